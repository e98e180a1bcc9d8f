"""Column expressions and scalar helpers. Nothing in this package triggers a Spark job."""
