"""Column expressions and the one text normaliser that runs as an Arrow-batched UDF."""
