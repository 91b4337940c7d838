"""fundlake: mutual-fund analytics as Spark DataFrame jobs.

The package cleans raw fund data (prices, investor transactions, scheme
metrics, portfolios, price-feed documents, index closes and industry
figures), loads a star schema, and computes reports, returns, risk and
benchmark measures, scorecards and market breakdowns.

Layout:

* ``functions``  - column expressions: parsing, trimming, mappings, clamps.
* ``sources``    - typed readers, feed flattening, profiling, exports.
* ``operators``  - DataFrame-in, DataFrame-out transformations.
* ``streaming``  - restartable Structured Streaming ingests.
* ``plans``      - named jobs that read the input tables from a folder and
  compose the operators; each takes ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
