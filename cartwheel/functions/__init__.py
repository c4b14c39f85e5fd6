"""Column expressions shared by the operators; all run inside the JVM, none is a Python UDF."""
