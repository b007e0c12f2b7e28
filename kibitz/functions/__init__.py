"""Column expressions. Each one is a native Spark expression, so it stays in the JVM."""
