"""Delivery lead-time analytics on Apache Spark.

A *lane* is a pair of an origin (a supplier or a sending warehouse) and a destination warehouse. The
*channel* distinguishes supplier deliveries from stock transfers, an *offer* is an item with its variant, and the
*lead time* is the number of whole days from order to receipt.
"""

__version__ = "0.1.0"
