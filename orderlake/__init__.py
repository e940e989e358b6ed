"""orderlake: a Spark-native batch and streaming build of a marketplace sales table.

Raw order exports (orders, lines, payments, reviews, customers, sellers,
products and a category translation) are typed into a bronze layer, cleaned
into a silver layer, rolled up per order and joined into one order-line sales
table written partitioned by English category.  Every step is a DataFrame
operator built from Spark's own functions, so Catalyst plans the work and the
cluster does it.
"""

__version__ = "0.1.0"
