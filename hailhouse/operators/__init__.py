"""Distributed operators that Spark lacks, or whose built-in versions process a whole group in one task.

The operators are independent of the trip schema: columns are passed by name.
"""
