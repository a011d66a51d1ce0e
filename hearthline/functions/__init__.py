"""Column expressions for manually entered values. All run in the JVM and return null on invalid input, never raising."""
