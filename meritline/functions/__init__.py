"""Column functions built entirely from native Spark expressions, so they run in the JVM."""
