"""warcscope: web-archive subject analytics on Spark.

Reads WARC/ARC crawls and imported collection tables into DataFrames, extracts
main text, links and language from captured pages, scores pages against a
subject vocabulary incrementally, and answers which subjects each site covers.

Layout:
  functions/  column expressions (URL keys, hosts, dates, text folding)
  sources/    table readers and writers (Parquet, CSV, archives, clustering)
  operators/  DataFrame -> DataFrame operators (integrity, analytics, HTML,
              language, subjects, reports)
  plans/      jobs of (spark, root): read the tables under root and run a query
  streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
