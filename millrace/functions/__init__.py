"""Column-level expression builders.

Most functions take and return Spark SQL expression strings. A mapping expands into hundreds
of nested calls, and passing them to Spark as one string avoids a JVM round trip for each.
"""
