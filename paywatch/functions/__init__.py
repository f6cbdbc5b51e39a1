"""Column expressions shared by the operators: JSON decoding, encoding and time buckets."""
