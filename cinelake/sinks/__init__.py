"""Writers: Parquet lake folders, JDBC tables and dated CSV report exports."""
