"""Row-level expressions and aggregates. All are made of built-in functions, so no row leaves the JVM."""
