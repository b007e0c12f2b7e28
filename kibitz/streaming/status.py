"""The account-status table kept current from the account service's replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibitz.operators import accounts
from kibitz.sources.tables import ACCOUNT_REPLIES_SCHEMA
from kibitz.streaming.log import VersionLog, arriving_files

REPLY_ACCOUNT_SCHEMA = ("batch_id long, attempt int, received_at timestamp, username string, "
                        "name_key string, tos_violation boolean, disabled boolean, title string")


class StatusStore:
    """Returned account objects of good replies, one version per run or micro-batch.

    The status table reduces them with the batch rule; a reply seen again (an exact
    copy, or a replayed batch) counts once because replies are identified by
    (batch_id, attempt).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = VersionLog(spark, f"{root.rstrip('/')}/replies", REPLY_ACCOUNT_SCHEMA)

    def apply(self, version: int, replies: DataFrame, mark: str = "run") -> None:
        self.log.write(version, accounts.parse_account_replies(replies))
        self.log.commit(version, replies.sparkSession.createDataFrame([(mark,)], "item string"))

    def merge(self, replies: DataFrame) -> None:
        """One run: adds ``replies`` as the next version."""
        self.apply(self.log.last_version() + 1, replies)

    def status(self) -> DataFrame:
        return accounts.account_status(self.log.rows().drop("version"))


def read_replies_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    return arriving_files(spark, landing_dir, ACCOUNT_REPLIES_SCHEMA, files_per_batch)


def start_status_upkeep(replies_stream: DataFrame, root: str, checkpoint_location: str,
                        available_now: bool = True):
    """Merges every micro-batch of replies into the status table under ``root``."""
    spark = replies_stream.sparkSession

    def merge(batch: DataFrame, epoch: int) -> None:
        store = StatusStore(spark, root)
        mark = f"stream-batch:{checkpoint_location.rstrip('/')}#{epoch}"
        store.apply(store.log.version_of(mark), batch, mark)

    writer = replies_stream.writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
