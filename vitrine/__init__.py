"""vitrine: monthly seller-performance reporting for an online marketplace, on Spark.

From raw extracts of shops, product listings, order lines and account managers the
library computes a per-shop scorecard, fresh-listing sales per account manager and the
month's distinct order count, plus the quality checks, history analytics, streaming
views and month-partitioned publishing that a data team runs around that report.

Every step is a plain function over Spark DataFrames or Columns:

* ``vitrine.functions`` -- Column expressions (periods, strict parsing, display formats)
* ``vitrine.sources``   -- table loading, CSV extracts, snapshot landing, schema checks
* ``vitrine.operators`` -- filters, joins, aggregates, data-quality checks, graphs, sketches
* ``vitrine.plans``     -- the reports and analytics composed from the operators
* ``vitrine.sinks``     -- month-partitioned publishing, exports, KPI history, backfills
* ``vitrine.streaming`` -- the order-lines stream and incremental merges
"""

__version__ = "0.1.0"
