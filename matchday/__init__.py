"""matchday: a Spark-native warehouse for football match pages and match documents.

The package turns fetched match pages and loaded batch files of nested JSON match
documents into staged tables, star-schema dimensions and facts, manager tenure
history, league, player and manager aggregates, and data-quality reports.

Layout:

* ``matchday.functions``  column expressions, dense key numbering and the page parser
* ``matchday.sources``    table readers and file/table sinks (raw files, ledger, batches)
* ``matchday.operators``  DataFrame -> DataFrame transformations, one per warehouse step
* ``matchday.plans``      composed jobs (whole warehouse build, whole extraction run)
* ``matchday.streaming``  incremental loading and staging with Structured Streaming
"""

__version__ = "0.1.0"
