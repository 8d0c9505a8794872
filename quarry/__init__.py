"""quarry: Spark-native operational reporting and web-data extraction.

The package is organised by role:

* ``quarry.sources``   readers and writers (parquet tables, feeds, workbooks, text)
* ``quarry.functions`` Column-level helpers (code normalisation, dates, money, URLs)
* ``quarry.operators`` reusable DataFrame operators (joins, folding distinct,
  graph walks, sequence statistics, HTML extraction)
* ``quarry.plans``     the reports and jobs built from them
* ``quarry.streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
