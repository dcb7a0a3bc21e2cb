"""Readers: named Parquet tables, bronze and silver trip files, object listings
and exported gold CSV text."""
