"""Column functions. All use built-in Spark expressions, except accent removal and HTML parsing."""
