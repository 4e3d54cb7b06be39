"""chainsift: ledger ETL and wallet analytics on Spark.

The package turns raw daily exports of a public ledger (blocks, transactions,
receipts and event logs) into typed, key-checked tables, keeps rolling-period
views over them and produces nightly wallet-activity reports, all with the
DataFrame and Spark SQL APIs.

Sub-packages:

* ``functions`` - column expressions for the export's encodings (hex epochs,
  mixed-resolution timestamps, decimal text, byte-limited text).
* ``sources``   - readers and writers for export files, schema files and
  node extraction.
* ``operators`` - cleaning, de-duplication, data checks and analytics.
* ``plans``     - views, reports, table loads and the named jobs.
* ``streaming`` - incremental loads and continuously maintained aggregates.
"""

__version__ = "0.1.0"
