"""Subscription retention and customer-value analytics on Spark.

Every analysis is a pure ``DataFrame -> DataFrame`` transformation built from
Spark's built-in aggregations, windows and joins.  ``churnscope.plans`` wires
them to the extract tables; ``churnscope.streaming`` keeps the main results
current while extract rows arrive as a stream.
"""

__version__ = "0.1.0"
