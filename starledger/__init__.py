"""starledger: a Spark-native retail order-line warehouse.

The library profiles raw spreadsheet exports of retail order lines, decides
which deliveries a load accepts, cleans the accepted rows, models them as a
star schema (four dimensions and one sales fact with exact decimal measures),
publishes the five tables all-or-nothing after an audit, reconciles the
result with its source and answers reporting queries over it.

Everything is a function from DataFrames to DataFrames; the heavy lifting is
left to Spark's optimizer and shuffle.
"""

from starledger.warehouse import Warehouse

__all__ = ["Warehouse"]
