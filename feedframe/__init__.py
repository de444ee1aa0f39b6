"""feedframe: ingest and query public-transport JSON feeds with Spark.

Feeds are HTTP endpoints polled on a period. Each response lands as one message in
the feed's topic (a Kafka topic, or a Parquet log with the same envelope columns).
The library turns that log into typed tables: stop pages, crowding profiles, fetch
health, topic housekeeping, and their streaming counterparts.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so the same code plans on a laptop and on a cluster.
"""

__all__ = ["schemas"]
