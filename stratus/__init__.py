"""stratus: a Spark-native engine for collecting, curating and analysing weather observations.

The package turns location lists into collection jobs, flattens JSON replies into typed
observation records, keeps a staging store, exports date-partitioned Parquet, loads it into a
warehouse table (append-once or keyed merge, with additive schema evolution) and computes daily
reports, history, monitoring and data-quality views. Every operator is a function from
DataFrames to DataFrames; Catalyst plans the work.
"""

__all__ = ["schemas"]
