"""A ledger of requests that the account service has answered, so that none is sent twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.operators import accounts
from kibitz.streaming.log import VersionLog

ANSWER_SCHEMA = "batch_id long, names string, attempt int, received_at timestamp, status int, body string"


class LookupLedger:
    """Answered requests under ``root``, one version for each round of requests.

    A lookup asks in rounds and commits each one. When it is stopped, or fails because the
    service does, a later one asks only about the names that no committed answer covers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = VersionLog(spark, root, ANSWER_SCHEMA)

    def answers(self) -> DataFrame:
        """All committed answers, their requests numbered apart over the rounds."""
        return self.log.rows().withColumn("batch_id", F.shiftleft("version", 32) + F.col("batch_id")).drop("version")

    def requests(self) -> DataFrame:
        """The answered requests as the service's log has them (batch_id, sent_at, names)."""
        return self.answers().select("batch_id", F.col("received_at").alias("sent_at"), "names")

    def replies(self) -> DataFrame:
        """The answers as the service's log has them."""
        return self.answers().select("batch_id", "attempt", "received_at", "status", "body")

    def unanswered(self, players: DataFrame) -> DataFrame:
        """Those of ``players`` (player) whom no answer covers, whatever the letter case."""
        known = accounts.requested_names(self.requests()).select("name_key").distinct()
        return players.select("player", F.lower("player").alias("name_key")).join(known, "name_key", "left_anti").select("player")

    def ask(self, players: DataFrame, fetch: Callable[[str], tuple[int, str]], batch_size: int = accounts.BATCH_SIZE,
            round_size: int = 100, **sending) -> int:
        """Asks about every player not covered yet, ``round_size`` requests at a time, and
        returns the number of requests. ``sending`` goes to ``accounts.send_requests``."""
        version, sent = self.log.last_version() + 1, 0
        batches = accounts.request_batches(self.unanswered(players), batch_size)
        # Stored, so that a request holds the same names in every round.
        todo = f"{self.log.root}/requests/{uuid.uuid4().hex}"
        batches.write.parquet(todo)
        batches = self.log.spark.read.schema(batches.schema).parquet(todo)
        total = batches.count()
        while sent < total:
            own = batches.where((F.col("batch") >= sent) & (F.col("batch") < sent + round_size))
            self.log.write(version, accounts.send_requests(own, fetch, **sending))
            self.log.commit(version, self.log.spark.createDataFrame([(f"requests {sent} and on",)], "item string"))
            version, sent = version + 1, sent + round_size
        return total
