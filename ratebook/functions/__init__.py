"""Column-level rules and conversions.  Every function maps Columns to a Column and runs
as a native Spark expression inside whole-stage codegen; none is a Python UDF."""
