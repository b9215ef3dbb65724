"""Column expressions for parsing and cleaning values and computing metrics.

Parsers take a string column name and return null for invalid input instead of raising. Most are built as a single
SQL expression, so a wide table needs one JVM call per column instead of dozens.
"""
