"""Spark SQL expression builders that take and return SQL strings for `selectExpr`, `where` or `expr`."""
