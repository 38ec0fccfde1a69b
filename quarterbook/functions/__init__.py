"""Column expressions, built from native Spark functions unless noted otherwise."""
