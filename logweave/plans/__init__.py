"""End-to-end jobs. Each public ``*_from_tables(spark, tables_dir)`` reads the Parquet tables
of an input folder and returns the job's result as a DataFrame."""
