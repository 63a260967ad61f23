"""Column rules (native Spark expressions) and the HTML field helper."""
