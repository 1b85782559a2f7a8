"""Column-level helpers: small Spark SQL expressions reused by the operators."""
