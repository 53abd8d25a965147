"""feira: a Spark-native daily ELT for commerce data.

Raw snapshots of a customer and product database, an order item extract, a paged sales API
and scraped competitor price pages are landed as day-partitioned Parquet, cleaned into staged
tables, merged incrementally, kept as type-2 history and aggregated into sales and price marts,
with data-quality checks alongside.  Every step is a function from DataFrames to a DataFrame
(or Column to Column), so Catalyst plans each job as a whole.

Layout:

* ``feira.functions`` - Column expressions: text cleansing, dirty number and time parsing,
  money arithmetic.
* ``feira.operators`` - generic DataFrame operators: latest-row dedup, upsert, type-2 history,
  profiling, data checks, connected components.
* ``feira.sources`` - readers and writers: declared raw schemas, partitioned loads, API pages,
  HTML pages, key-range extraction.
* ``feira.plans`` - the commerce jobs: staging, marts, history, checks, analytics, the daily run.
* ``feira.streaming`` - the same jobs fed by Structured Streaming with exactly-once merges.
"""

__version__ = "0.1.0"
