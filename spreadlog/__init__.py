"""spreadlog: Spark jobs for logs of options box-spread paper trades.

The package loads raw trade-log lines (CSV folders or Parquet tables of text
columns), cleans them into typed trade records, keeps them in an append-only
Parquet store, and computes profit reports and rolling-volatility BUY / SELL /
HOLD signals.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own column expressions, so Catalyst plans, prunes and pushes
filters down, and no data row passes through the Spark driver.

Subpackages:

* ``functions`` - column expressions shared by the operators (parsing,
  rounding, hour and session labels, exact variance comparison).
* ``sources`` - readers and writers: raw log tables and CSV folders, the typed
  store, JDBC, and signal file exports.
* ``operators`` - cleaning, data quality, reports, rankings, trade sequences,
  signals and approximate percentiles.
* ``plans`` - whole jobs: loading into the store and multi-output runs, plus
  ``catalog`` with one entry point per named query.
* ``streaming`` - Structured Streaming versions of ingest, summaries and
  signals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
