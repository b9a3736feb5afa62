"""Procurement analytics on Spark.

Turns raw purchase-order extracts, a change feed and a supplier master into
current orders, supplier scorecards, monthly trends, risk scores, quality
reports and a published star schema.  Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst
plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
