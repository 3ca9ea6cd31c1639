"""Reading and landing data: archives, lenient text, fixed-width members,
CSV and partitioned Parquet."""
