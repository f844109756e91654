"""loomstar: a Spark warehouse for a handmade-goods marketplace.

It consolidates four differently shaped order sources into one order record,
upserts that record into a star schema (customer, craftsman and product
dimensions and an order fact) with stable warehouse ids, and keeps monthly
customer, craftsman and marketplace reports up to date, in full or
incrementally, in batch or from a stream.
"""

__version__ = "0.1.0"
