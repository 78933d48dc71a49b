"""Clickstream and event analytics as composable Spark DataFrame operators.

The package is organised by concern:

* ``sources``   -- reading tables, text lines and message-topic records.
* ``functions`` -- column expressions (tokenising, rendering, URL parsing).
* ``plans``     -- reusable distributed plans: ordered running aggregates and
                   as-of lookups that never funnel all rows through one task.
* ``operators`` -- the analytics themselves (windows, rankings, running
                   aggregates, lateness, timers, joins, behaviour patterns).
* ``streaming`` -- Structured Streaming forms of the operators.
* ``sinks``     -- text, partitioned-file and JDBC outputs.
* ``jobs``      -- ready-made jobs that bind operators to a folder of tables.
"""

__all__ = ["session"]
