"""Column expressions for events, timestamps and JSON strings. All of them run inside the JVM."""
