"""Column expressions for parsing strings, normalizing keys and computing distances. All run inside the JVM."""
