"""Column expressions built from native Spark functions, so that they run inside the JVM."""
