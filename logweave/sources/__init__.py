"""Readers and writers: daily file sets, relational databases, workbooks and table sinks."""
