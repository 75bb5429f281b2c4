"""Column expressions: per-row logic that Spark evaluates in the JVM."""
