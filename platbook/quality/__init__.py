"""Data quality checks and profiling to assess the records before use."""
