"""shelfwise: retail sales analytics and demand forecasting on Spark.

The library turns a raw feed of store sale lines into a validated fact table,
summary marts, management reports, dashboard and chart data, demand features
and forecasting models.  Every step is a DataFrame transformation, so Spark
plans, partitions and spills the work; nothing is gathered on the driver.

Layout:

* ``shelfwise.functions`` - column helpers (exact rounding, week numbers,
  date validation, risk tiers).
* ``shelfwise.sources`` - schemas, the raw feed reader and validator, the
  lookup tables and table writers.
* ``shelfwise.operators`` - DataFrame -> DataFrame operators: reports, marts,
  dashboard insights, features, demand, approximate statistics, forecasting.
* ``shelfwise.plans`` - jobs over a folder of tables: load, merge, refresh,
  export, training and scoring.
* ``shelfwise.streaming`` - Structured Streaming ingest and state.
"""

__version__ = "0.1.0"
