"""tarmac: airport turnaround and punctuality billing on Apache Spark.

The library reads raw logs of aircraft movements, cleans them, pairs each
arrival with its departure, measures late departures and early arrivals,
separates the minutes caused by ground handling, and applies each airline's
surcharge tiers and exception flags to produce monthly billing reports.

Everything is expressed with DataFrame operations and native column
expressions so that Catalyst plans it and the same code runs on a laptop or a
cluster.

Sub-packages:

- ``functions``: ``Column -> Column`` building blocks (text cleaning, time
  parsing, delay metrics, tariff tiers, flags).
- ``sources``: readers for the landed movement log, raw export files and the
  rule tables.
- ``operators``: ``DataFrame -> DataFrame`` steps (normalisation, month
  selection, latest-leg reduction, pairing, quality checks, aggregates).
- ``plans``: airline report contracts, the monthly billing run and its sinks.
- ``streaming``: Structured Streaming versions of the alerting, pairing,
  counting and ingest jobs, and the batch upsert of current movements.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
