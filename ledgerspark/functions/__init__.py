"""Column expressions for money, dates, text and JSON. All of them run inside the JVM."""
