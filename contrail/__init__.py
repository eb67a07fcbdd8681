"""contrail: batch analytics for air-traffic flight lists on Apache Spark.

The package moves monthly flight lists through bronze (landed as delivered),
silver (typed, cleaned, deduplicated) and gold (a star schema) layers, loads
new flights into a warehouse table with an insert-only merge, and offers
profiling, data-quality tests and traffic reports.  Every step is a Spark
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:
  functions/  column expressions (parsing, codes, durations, geography)
  operators/  DataFrame -> DataFrame building blocks
  sources/    readers and writers (Parquet, CSV, catalog tables)
  plans/      jobs that read the input tables and return or write results
  streaming/  Structured Streaming versions of landing and merging
"""

__version__ = "0.1.0"
