"""Data sources: live databases over JDBC and Parquet database exports."""
