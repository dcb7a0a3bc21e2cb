"""DataFrame-to-DataFrame operators: cleaning, gold measures, data quality,
file selection and warehouse loading."""
