"""Column expressions composed of built-in Spark functions. All are independent of the session time zone."""
