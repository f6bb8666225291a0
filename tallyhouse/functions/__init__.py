"""Column expressions. All run in the JVM except those in ``python_lookups``."""
