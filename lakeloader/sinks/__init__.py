"""Writers: files, catalog tables and SQL databases."""
