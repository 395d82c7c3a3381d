"""Column expressions with strict SQL semantics, all composed of Spark built-ins."""
