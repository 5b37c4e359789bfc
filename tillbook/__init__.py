"""tillbook: a Spark-native sales warehouse.

Turns landed invoice lines of an online shop into a checked, documented star
schema: profiling, cleaning, customer and product dimensions, a sales fact
table, data-quality checks with history, versioned snapshots, lineage
metadata, revenue summaries and storage layouts for fast lookups, in batch
and as Structured Streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst plans it and the work runs on the executors.
"""

__all__ = ["schema"]
