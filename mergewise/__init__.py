"""Pull-request analytics on Spark.

The package turns stored repository-API responses into flat tables, builds
one feature row per pull request, prepares chronological train/test sets,
trains linear and forest models, and reports metrics as DataFrames.

Layout:

* ``functions``  Column -> Column helpers (UTC parsing, hours, lengths, logs).
* ``sources``    declared schemas, table loading, CSV/Parquet IO, response parsing.
* ``operators``  DataFrame -> DataFrame building blocks (dedup, global order,
  quantiles, imputation, scaling, histograms).
* ``plans``      the jobs: crawl ingest, feature tables, datasets, reports.
* ``models``     linear, logistic and forest estimators.
* ``metrics``    regression and classification evaluation.
* ``streaming``  Structured Streaming versions of the ingest and review latency.
"""

__all__ = ["functions", "sources", "operators", "plans", "models", "metrics", "streaming"]
