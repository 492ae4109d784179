"""Column expressions for timestamps, contributor identities and page files, using only Spark built-ins."""
