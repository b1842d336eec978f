"""bazaar: marketplace analytics on Spark.

Loads raw order, payment, review, product, seller and customer files, cleans them, builds a star
schema with an incrementally maintained order fact, and computes sales, cohort, retention, churn,
performance and data-quality results as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
