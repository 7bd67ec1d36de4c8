"""tickvault: exchange market-data analytics on Spark.

Lands raw trades, candles, 24-hour tickers and symbol metadata in a partitioned
Parquet lake, loads them incrementally into a typed warehouse, publishes
dashboard marts, trains a polynomial price model with MLlib and scores the live
trade stream with Structured Streaming.  Every operator is a function from
DataFrames to a DataFrame that handles all symbols in one plan.
"""

__version__ = "0.1.0"
