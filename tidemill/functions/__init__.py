"""Column expressions for cases where Spark's built-in functions are too lenient or inexact.

All of them run in the JVM and return null on invalid input instead of raising an error.
"""
