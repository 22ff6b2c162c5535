"""Semantic review search and rating-aware product ranking on Spark.

The package is organised the way a Spark job is written:

* ``sources``   -- reading and writing the tables (Parquet stores, raw JSON feeds,
  SQL tables).
* ``functions`` -- ``Column`` expressions: vector validity, squared L2 distance,
  normalisation, Bayesian average, display formatting, text encoders.
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks: exact and
  approximate nearest-neighbour search, Bayesian ranking, skew-safe row numbering,
  k-means partitioning.
* ``plans``     -- the jobs a data team runs: search-and-rank, catalog and review
  maintenance, ingestion, embedding.
* ``streaming`` -- the same jobs as Structured Streaming queries.

Every function takes DataFrames (or a session and paths) and returns a lazy
DataFrame; the caller owns the ``SparkSession``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
