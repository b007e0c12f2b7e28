"""Incremental and streaming upkeep of the games, metrics and account-status tables.

Each table is an append-only log of versions under one folder. A batch run or a
stream micro-batch writes its rows as a new version, then a marker that commits it;
a retried version overwrites its own folder, so no row is lost or doubled. Reading a
table reduces the committed versions with the same rule the batch jobs use (the
latest copy of a game, the latest answer about an account), which makes the result
independent of how the input was split into runs.
"""
