"""salesmart: a sales star-schema warehouse built as Spark DataFrame jobs.

The package reads order-entry extracts (orders, order lines, products, sales
people, people, product reviews) and delivered rating files, and builds a
fiscal calendar, a product dimension, a yearly sales-associate dimension and a
sales fact table in exact decimal arithmetic.  Surrogate keys, data-quality
checks, row history and all-or-nothing publishing are distributed jobs on
Spark's public API.
"""

from salesmart.params import LoadParams

__all__ = ["LoadParams"]
