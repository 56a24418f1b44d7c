"""tracescope: Spark jobs for profiling, loading and analysing cluster traces
and ship-logbook CSV files.

Subpackages:

* ``sources``   - text, CSV and Parquet readers, line numbering
* ``functions`` - column expressions for raw comma-separated text
* ``operators`` - reusable DataFrame building blocks (latest row, top-k, ...)
* ``ingest``    - validated loads of trace shards and logbook files
* ``plans``     - the analysis jobs, one function per report
* ``streaming`` - Structured Streaming versions of the live reports
"""
