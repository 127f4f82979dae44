"""Column expressions. They take column names, run inside the JVM, and give null rather than fail on bad input."""
