"""quayside: Spark jobs for port-call data.

The package turns landed service answers, pushed messages, sign-ups, watch requests,
trade CSV files, exchange configurations and anchorage zones into typed tables, a fleet
picture, an arrival board, per-tenant ingest tables, zone placements and trade-document
push messages. Every job is a function from DataFrames to DataFrames built from
Spark's own functions, so Catalyst plans it and the work spreads over a cluster.

Layout:

- ``functions``: column expressions shared by the jobs (id and time rules, JSON checks,
  purpose labels, ring containment).
- ``sources``: readers that turn raw tables into typed rows.
- ``operators``: joins, latest-row picks, aggregations and document transforms.
- ``streaming``: Structured Streaming versions of the ingest and latest-state jobs.
- ``plans``: end-to-end jobs of ``(spark, base_dir)`` that read the tables of one folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
