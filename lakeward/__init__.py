"""lakeward: a PySpark engine for a CSV customer-ingestion data lake.

Raw CSV objects land in object-storage buckets (here modelled by the
``landed_objects`` table, one row per object version with its bytes).
lakeward parses those bodies on the executors, checks headers, infers and
registers schemas, deduplicates and curates customer records, evaluates
data-quality rules and writes Parquet or ORC, in batch or incrementally.
"""

__all__ = ["session", "zones"]
