"""Composable scalar functions that take and return Spark SQL expression strings."""
