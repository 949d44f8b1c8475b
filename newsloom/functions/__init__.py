"""Column expressions for text, time and JSON. All of them are evaluated inside the JVM."""
