"""Scalar expression builders. Each takes and returns Spark SQL expression strings, for `selectExpr` or `where`."""
