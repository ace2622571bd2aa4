"""General-purpose DataFrame operators shared across workloads.

This package only contains operations that Spark lacks or cannot run safely under key skew.
Workloads call Spark directly for plain filters, projections, unions and aggregations.
"""
