"""Row-level expressions.

Most are returned as Spark SQL strings for ``selectExpr`` and ``where``. Flow tables are wide, and
a string needs only one JVM call, whereas a ``Column`` expression tree needs one per node.
"""
