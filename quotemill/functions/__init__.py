"""Column expressions. Each function takes column names or SQL expressions and returns a Column.

All of them use built-in Spark expressions and are independent of the session time zone.
"""
