"""pricelake: Spark jobs that load, clean and serve keyed stock-price data.

Two loads sit at the centre of the library:

* the daily close load, which parses staged CSV files, drops bad rows and
  appends only the closes whose ``(company, close_date)`` is not stored yet
  (first write wins) to a year-partitioned Parquet table;
* the tick load, which decodes JSON tick records, appends the clean ticks to a
  year-partitioned history and rebuilds a latest-price-per-symbol snapshot.

Everything is a DataFrame in, DataFrame out function so the same code serves
batch jobs and Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
