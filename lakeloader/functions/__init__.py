"""Column -> Column helpers. All run inside the JVM (no Python per row)
except the optional UDF wrappers in ``udfs``."""
