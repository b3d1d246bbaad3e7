"""Column expressions. Each takes column names or SQL expressions and runs entirely in the JVM."""
