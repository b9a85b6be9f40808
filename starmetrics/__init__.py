"""starmetrics: star-schema business analytics as Spark DataFrame jobs.

The package cleans raw landing data into facts and dimensions and computes the
measures a BI team reports on: period comparisons, year-to-date totals, moving
averages, compounded rates, seasonality, ranks, shares, percentiles, status
bands and RFM customer segments, for three domains (economic indicators,
labour-market flows and e-commerce sales).

Layout:

- ``functions``: Column-level helpers (NULL arithmetic, whole-day counts,
  rule chains, pt-BR captions).
- ``operators``: generic DataFrame operators (month spines and time windows,
  ranks and shares, exact and approximate percentiles, grouping-set
  breakdowns, latest-row merges).
- ``sources``: declared schemas, readers (Parquet, CSV, JDBC) and sinks
  (partitioned tables, published stars, incremental loads).
- ``plans``: the domain jobs, each a ``DataFrame -> DataFrame`` function plus a
  ``(spark, data_dir)`` job that reads the raw tables.
- ``streaming``: continuous ingestion of the labour fact.
"""

__version__ = "0.1.0"
