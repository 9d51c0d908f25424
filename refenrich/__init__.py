"""Enrichment of trade streams with instrument reference data, on Spark.

The package keeps keyed instrument tables current from changelogs, looks
trades up by exact key, prefix, range or point in time, maintains list views
and prefix indexes, decodes and exports topic records, and routes matched,
unmatched and malformed records to separate outputs.

Layout:

* ``sources``   - declared schemas, table and topic readers, Avro/JSON I/O, sinks
* ``functions`` - column expressions (keys, hashes, time parsing, validation)
* ``operators`` - DataFrame -> DataFrame building blocks (tables, lookups,
  temporal joins, routing, list views, profiles)
* ``plans``     - the batch jobs, each taking a SparkSession and a data folder
* ``streaming`` - Structured Streaming jobs with checkpoints and stateful stores
"""
