"""tillroll: point-of-sale receipt analytics on Spark.

Receipt documents (nested rows with business, cashier, customer, product lines,
promotions and payments) are normalised into flat tables and turned into
promotion-aware profit, customer loyalty, staffing and turnover reports, plus
data-quality and streaming jobs.  Every operator is a function over Spark
DataFrames built from Spark's own expressions, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
