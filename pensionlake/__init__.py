"""pensionlake: a Spark-native warehouse for monthly corporate-pension feeds.

The library turns raw spreadsheet feeds (assets, income, wins, losses,
trustee performance) into clean, company-resolved facts, keeps an identity
index and reference dimensions current, and maintains an SCD2 contract
history with monthly status snapshots.  Every job is a DataFrame plan:

* ``pensionlake.functions`` -- column expressions (cleaning, parsing, hashing)
* ``pensionlake.sources``   -- readers and file selection for the monthly drops
* ``pensionlake.operators`` -- DataFrame-to-DataFrame jobs (joins, aggregates,
  windows, history, quality checks, load modes)
* ``pensionlake.plans``     -- feed pipelines and named jobs over a table folder
* ``pensionlake.streaming`` -- Structured Streaming ingestion and work queues
"""

__version__ = "0.1.0"
