"""Row-level rules as Spark SQL expressions.

Every function takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``F.expr``. An expression
over all 33 attributes therefore takes one JVM call, where the Column API would need over a thousand.
"""
