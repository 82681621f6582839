"""Column-expression builders that compile to JVM-side Spark expressions."""
