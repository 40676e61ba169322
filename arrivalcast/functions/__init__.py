"""Column expressions. All run in the JVM and return null instead of raising on malformed input."""
