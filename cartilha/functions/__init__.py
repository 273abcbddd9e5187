"""Column expressions for raw cells, CSV text, paths and measures. All run in the JVM."""
