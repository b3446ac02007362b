"""Column expressions. All run in the JVM, return null for invalid input and ignore the session time zone."""
