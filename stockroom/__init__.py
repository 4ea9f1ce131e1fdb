"""stockroom: inventory reservation and order-fulfilment analytics on Spark.

The library turns an online shop's raw tables, its order-event outbox and the
Kafka-shaped topic feeds that carry them into decoded events, a per-stock-key
balance fold, one verdict per order, lifecycle stages, constraint checks and
log reports. Every operator is a function from DataFrames to DataFrames built
on Spark's public DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
