"""strata: raw (bronze) -> clean (silver) -> star-schema (gold) batch pipelines on Spark.

The package is split by role:

* ``sources`` and ``sinks``: reading landing files and layer tables, writing datasets and tables.
* ``functions``: column expressions (calendar parts, durations, hash keys, code labels, casts).
* ``operators``: table-level building blocks (cleaning, deduplication, profiling, star joins, dense ids).
* ``plans``: the three worked pipelines (trip lakehouse, trip warehouse, racing lakehouse).
* ``streaming``: the file-stream variants of the trip loads.
"""

__version__ = "0.1.0"
