"""Column expressions built only from Spark's built-in functions (they run in generated JVM code)."""
