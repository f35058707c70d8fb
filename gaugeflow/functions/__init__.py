"""Column expressions shared by the operators; all run as Spark built-ins."""
