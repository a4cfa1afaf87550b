"""logloom: log and event analytics on Spark.

Raw broker messages, socket feed lines, KPI series and export files are turned into
typed tables, transaction sequences, windowed aggregates, lookups and alert rows,
with DataFrame functions that run the same way on a laptop and on a large cluster.

Sub-packages:

* ``functions``  column-level helpers (UTF-8 decoding, line handling, number parsing).
* ``sources``    readers for the raw tables, broker topics, rule tables and databases.
* ``operators``  DataFrame-to-DataFrame building blocks (parsing, sequence matching,
                 windows, joins, ranking, changelogs, KPI features).
* ``plans``      named analytics jobs: ``fn(spark, data_dir) -> DataFrame``.
* ``streaming``  the continuous versions of the jobs, with checkpoints.
* ``sinks``      writers for tables, text files, databases, HTTP endpoints and topics.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped-map and stateful operators run library functions on executors; pickling them
    by value means executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
