"""Air-traffic movement analytics on Spark.

The package turns raw yearly movement reports (delivered as `;`-separated text
files whose headers drift from year to year) and an airport directory into one
typed movement table, and computes the traffic and passenger tables a
dashboard, an analyst or a downstream job reads from it.

Layout:

* ``sources``   – raw tables, file validation and the conformed movement and
  directory tables.
* ``functions`` – column expressions: field splitting, missing-value tokens,
  date and number coercion, rounding and text formatting.
* ``operators`` – DataFrame-to-DataFrame operators: scopes and filters,
  aggregates, route rankings, directory joins, data-quality checks and sketches.
* ``plans``     – whole jobs: the per-page table sets, the full refresh, the
  incremental merge and atomic table publishing.
* ``streaming`` – Structured Streaming ingestion and continuously maintained
  aggregates.
"""

__version__ = "0.1.0"
