"""File writers and atomic loads into Parquet tables or a relational database."""
