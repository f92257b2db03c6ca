"""Column expressions shared by the operators. All of them are built-in functions that run in the JVM."""
