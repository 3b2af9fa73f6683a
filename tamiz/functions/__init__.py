"""Row-level helper functions.

Most functions here take and return Spark SQL expression strings. Operators apply them to every column of a wide
table, and one parsed expression costs a single JVM call where a `Column` tree costs dozens.
"""
