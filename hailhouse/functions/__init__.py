"""Scalar SQL expression helpers.

Every helper takes and returns Spark SQL expression strings, so that one definition serves both
DataFrame code (``selectExpr``, ``where``, ``F.expr``) and the stored SQL of the published views.
All of them compile to generated JVM code; none is a Python UDF.
"""
