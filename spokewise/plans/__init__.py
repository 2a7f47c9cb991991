"""Jobs: each function takes a SparkSession and the folder holding the
staged Parquet tables, and returns the lazy DataFrame of one result."""
