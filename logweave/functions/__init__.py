"""Column expressions used by the jobs. Every function maps Columns to a Column and stays
inside Spark's code-generated expression engine unless its docstring says otherwise."""
