"""Row-level expressions that use only Spark's built-in functions.

Per-column expressions are built as SQL strings (the ``*_sql`` functions): a feed can have hundreds of
columns, and one ``selectExpr`` is far cheaper to build than thousands of ``Column`` calls.
"""
