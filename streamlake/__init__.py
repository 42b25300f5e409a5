"""streamlake: event-feed enrichment and road-traffic alerting on Apache Spark.

Two jobs share this package:

* the transaction feed job admits unconfirmed-transaction JSON messages, keys
  them by transaction hash and enriches them with derived fields;
* the traffic job turns road-camera plate reads into vehicle speeds and
  sliding-window congestion alerts, with late-data, dead-letter and lake outputs.

Every step is a ``DataFrame -> DataFrame`` function, so the same code runs as a
batch backfill or inside a Structured Streaming query.
"""

__all__ = ["session"]
