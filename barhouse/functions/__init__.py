"""Column expressions: measure parsing, labels and payload decoding.

Everything here builds JVM-side expressions from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation.
"""
