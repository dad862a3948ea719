"""Column expressions. All of them run inside the JVM and none raises on bad input."""
