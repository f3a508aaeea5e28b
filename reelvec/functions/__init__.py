"""Column expressions shared across jobs; all run inside the JVM."""
