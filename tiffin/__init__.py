"""tiffin: a Spark-native analytics warehouse for food-delivery orders, customers and reviews.

The package turns raw landing data (orders, order lines, restaurant listings,
customers, dishes, reviews and review labels) into a star schema, incrementally
maintained facts, data-quality reports, review labels and dashboard metrics.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job; I/O lives at the edges in ``tiffin.sources``.
"""

__version__ = "0.1.0"
