"""Lending analytics on Spark.

Batch and streaming jobs over consumer-lending data: call records loaded
into a keyed table, loan applications summarized per day and region, and
nested loan messages from a Kafka topic flattened to one row per document,
plus the tables behind the lending dashboards.  Every job is a DataFrame
transform; readers and writers sit at the edges so that batch and stream
share the same code.
"""

__all__ = ["schemas"]
