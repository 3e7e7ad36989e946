"""Preparing text corpora for training language models: secrets, duplicates, quality, mixing,
language, page text, leaked test passages and token files. Every job takes DataFrames; the
``*_from_tables`` functions read ``<tables_dir>/<table>.parquet``."""
