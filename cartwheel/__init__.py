"""cartwheel: shopper-behaviour analytics and repeat-buyer modelling on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - typed readers for the activity log, profiles, pairs and the
  keyed-store write log, plus CSV/JSON/Parquet sinks.
* ``functions`` - column expressions (glob matching, geo cells, byte slices,
  repeatable hash uniforms, index normalisation).
* ``operators`` - table-scale operators: feature counts, keyed upserts with
  expiry, ordered sequences, set algebra, rankings, sketches, bitmaps and
  radius joins.
* ``plans``     - the jobs a data team runs, each a function of
  ``(spark, data_dir, ...)`` that reads the tables and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
