"""Column expressions that run in the JVM and do not trigger Spark jobs."""
