"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions (usually column names) and returns a parenthesised SQL expression, so
results can be nested, including inside ``transform`` and ``aggregate`` lambdas. Pass the result to
``selectExpr``, ``where`` or ``F.expr``. This sends a long expression to the JVM in one call, whereas the
``Column`` API would need one call per operator.
"""
