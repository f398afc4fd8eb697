"""tillcraft: a Spark-native sales warehouse for a retail chain.

Raw product, customer and transaction feeds are cleaned, loaded into a star
schema, enriched into a line-grain sales fact and folded into an order-grain
fact; reports, data-quality checks, key maintenance, basket mining and
streaming loads all run as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
