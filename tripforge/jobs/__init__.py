"""End-to-end jobs over a lake folder: ingest, cleaning, gold build, warehouse
load, row-level JDBC load and the monthly chain that runs them in order."""
