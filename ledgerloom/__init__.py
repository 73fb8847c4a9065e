"""ledgerloom: batch record reconciliation and reporting on Spark.

The package reads positional text, packed-decimal binary records and Parquet
tables into DataFrames, reshapes and reconciles them, and writes Parquet,
positional files and paginated text reports.  Everything runs as Spark
DataFrame plans; no data rows are gathered on the driver.

Subpackages:

* ``functions`` -- column expressions: padding, positional layouts, code
  tables, EBCDIC and packed-decimal decoding, date handling.
* ``sources`` -- readers and writers for tables, positional text files and
  fixed-length binary records, plus the run-folder helpers.
* ``operators`` -- reusable DataFrame operators: slot unpivoting, keep-first
  de-duplication, match-merge, ordered row numbering, pagination.
* ``plans`` -- the batch jobs built from them (address updates, exception
  report, anniversary reset, branch listing, profiles).
* ``streaming`` -- incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
