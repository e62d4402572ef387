"""Column expressions that use only Spark built-ins and never raise on invalid data."""
