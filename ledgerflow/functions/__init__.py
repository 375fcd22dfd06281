"""Column-expression helpers: calendar arithmetic, type lookups, text and parsing.

Everything here returns ``pyspark.sql.Column`` expressions built from Spark's
own functions, so they stay inside whole-stage code generation.
"""
