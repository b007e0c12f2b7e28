"""kibitz: fair-play analytics over archives of online chess games, on Apache Spark.

The package turns a raw PGN archive (held as a table of text lines) and the log of
an account service into typed games, per-player histories and metrics, suspect
lists, confirmed cheaters, think-time statistics and cohort tests. Every step is a
``DataFrame -> DataFrame`` function or a ``Column`` expression, so Catalyst plans
the whole job and the work scales out with the cluster.

Layout:

* ``kibitz.sources``   - readers and writers (archive lines, raw PGN text, service log, Parquet).
* ``kibitz.functions`` - column expressions (tag values, clocks, move times, t-test p-values).
* ``kibitz.operators`` - table operators (records, games, players, detection, accounts, think time, reports).
* ``kibitz.plans``     - named jobs that read a folder of input tables and return a result.
* ``kibitz.streaming`` - incremental and streaming maintenance of the games and status tables.
"""

__version__ = "0.1.0"
