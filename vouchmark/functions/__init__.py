"""Column expressions built only from native Spark functions, so all evaluation stays in the JVM."""
