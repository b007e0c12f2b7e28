"""The games table kept current from arriving archive files, in batch runs or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.functions.numeric import round_ratio
from kibitz.operators import detect, players, records
from kibitz.sources.tables import PGN_LINES_SCHEMA
from kibitz.streaming.log import VersionLog, arriving_files

# Raw fields of a kept record, as stored in the log (typed on read).
RECORD_SCHEMA = ("ingested_at timestamp, source string, line_no long, movetext string, "
                 + ", ".join(f"{c} string" for c in records.RECORD_TAGS.values()))
RECORD_PAYLOAD = ["ingested_at", "source", "line_no", "movetext", *records.RECORD_TAGS.values()]
QUARANTINE_SCHEMA = "source string, line_no long, reason string, first_line string"
# Begins the commit item that names a stream's micro-batch.
BATCH_MARK = "stream-batch:"


class GamesStore:
    """Games, quarantine and processed sources under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = spark
        self.games_log = VersionLog(spark, f"{root}/games", RECORD_SCHEMA)
        self.quarantine_log = VersionLog(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def apply(self, version: int, lines: DataFrame, mark: str | None = None) -> None:
        """Parses ``lines`` (whole sources) and stores version ``version``: the winning copy
        of every game in them, and their invalid records. One marker, written last, commits
        both; ``mark`` names the batch in it. Safe to repeat for one version."""
        winners = records.latest_per_game(records.valid_records(records.record_fields(lines)), RECORD_PAYLOAD)
        self.games_log.write(version, winners)
        self.quarantine_log.write(version, records.quarantine(records.record_fields(records.without_moves(lines))))
        done = lines.select("source")
        if mark is not None:
            done = done.unionByName(self.spark.createDataFrame([(mark,)], "source string"))
        self.games_log.commit(version, done)

    def done_sources(self) -> DataFrame:
        return self.games_log.commits().where(~F.startswith("item", F.lit(BATCH_MARK))) \
            .select(F.col("item").alias("source")).distinct()

    def games(self) -> DataFrame:
        """The games table: the latest copy of every game over all committed versions."""
        kept = records.latest_per_game(self.games_log.rows(), RECORD_PAYLOAD)
        return records.typed_game(kept).select(*records.GAME_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.quarantine_log.rows(self.games_log.commits()).drop("version").dropDuplicates(["source", "line_no"])


def ingest_new_sources(spark: SparkSession, pgn_lines: DataFrame, root: str) -> bool:
    """One incremental run: takes every source of ``pgn_lines`` not yet done, stores its
    games and quarantined records as the next version, then marks its sources done.

    A run stopped part-way leaves its version uncommitted; the next run redoes the same
    sources under the same version. Returns whether there was anything new.
    """
    store = GamesStore(spark, root)
    new_lines = pgn_lines.join(store.done_sources(), "source", "left_anti")
    if new_lines.isEmpty():
        return False
    store.apply(store.games_log.last_version() + 1, new_lines)
    return True


def read_lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Archive lines as a stream of Parquet files; each file holds whole sources.

    With None for ``files_per_batch``, a batch takes all files that have arrived. Then a source
    may be spread over many files, if they arrive together."""
    return arriving_files(spark, landing_dir, PGN_LINES_SCHEMA, files_per_batch)


def start_game_ingest(lines_stream: DataFrame, root: str, checkpoint_location: str,
                      available_now: bool = True, on_batch=None):
    """Keeps the games table under ``root`` current from a stream of archive lines.

    Each micro-batch becomes the store's next version, marked with the stream's checkpoint
    and its epoch, so batch runs and other streams can share the store. Spark's checkpoint
    records which files were taken, and a replayed epoch rewrites its own version.
    ``on_batch(store, batch, version)`` runs after each version is committed.
    """
    spark = lines_stream.sparkSession

    def upsert(batch: DataFrame, epoch: int) -> None:
        store = GamesStore(spark, root)
        mark = f"{BATCH_MARK}{checkpoint_location.rstrip('/')}#{epoch}"
        version = store.games_log.version_of(mark)
        store.apply(version, batch, mark)
        if on_batch is not None:
            on_batch(store, batch, version)

    writer = lines_stream.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


SUMS_SCHEMA = ("player string, games long, wins long, elo_sum long, elo_n long, "
               "opp_sum long, opp_n long, diff_sum long, diff_n long")


def metric_sums(games: DataFrame, sign: int = 1) -> DataFrame:
    """Per player, the additive parts of the metrics over human slow-game rows, times ``sign``."""
    rows = players.human_rows(players.player_game_rows(players.slow_games(games)))
    sums = rows.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("outcome") == 1, 1)).alias("wins"),
        F.sum("player_elo").alias("elo_sum"), F.count("player_elo").alias("elo_n"),
        F.sum("opponent_elo").alias("opp_sum"), F.count("opponent_elo").alias("opp_n"),
        F.sum("rating_diff").alias("diff_sum"), F.count("rating_diff").alias("diff_n"))
    columns = [c.split()[0] for c in SUMS_SCHEMA.split(", ")[1:]]
    return sums.select("player", *[(F.coalesce(F.col(c), F.lit(0)) * sign).cast("long").alias(c)
                                   for c in columns])


#: What metrics need of a game's winning copy: everything but its moves.
STATE_COLUMNS = [c for c in RECORD_PAYLOAD if c != "movetext"]
STATE_SCHEMA = ", ".join(c for c in RECORD_SCHEMA.split(", ") if not c.startswith("movetext"))
#: Begins the commit item of a version that holds all that the versions before it hold.
BASE_MARK = "base"


def _sums_of(copies: DataFrame, sign: int = 1) -> DataFrame:
    return metric_sums(records.typed_game(copies.withColumn("movetext", F.lit(None).cast("string"))), sign)


class MetricsStore:
    """Per-player metrics kept as additive sums beside a games store.

    A refresh takes in every version of the games store that it has not seen, whoever added it:
    it adds the contribution of each game whose stored copy is new or better and subtracts that
    of the copy it replaces, so totals match a full recomputation. The copies are kept without
    their moves. After ``versions_per_base`` refreshes, copies and sums are written anew as one
    version, and older ones are not read again.
    """

    def __init__(self, spark: SparkSession, root: str, versions_per_base: int = 16):
        self.spark, self.versions_per_base = spark, versions_per_base
        self.copies = VersionLog(spark, f"{root.rstrip('/')}/metric_games", STATE_SCHEMA)
        self.log = VersionLog(spark, f"{root.rstrip('/')}/metric_sums", SUMS_SCHEMA)

    def _since_base(self, log: VersionLog, base: int) -> DataFrame:
        return log.rows(self.log.commits()).where(F.col("version") >= base)

    def _base(self) -> int:
        return self.log.commits().where(F.col("item") == BASE_MARK).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def refresh(self, store: GamesStore) -> None:
        """Takes in what is new in ``store``. A refresh that was stopped is done again."""
        seen = self.log.commits().where(F.col("item") != BASE_MARK).select(F.col("item").cast("long").alias("version"))
        fresh = [r.version for r in store.games_log.commits().select("version").distinct().join(seen, "version", "left_anti").collect()]
        if not fresh:
            return
        version, base = self.log.last_version() + 1, self._base()
        incoming = records.latest_per_game(store.games_log.rows().where(F.col("version").isin(fresh)), STATE_COLUMNS)
        earlier = self._since_base(self.copies, base).join(incoming.select("tag_game_id"), "tag_game_id", "left_semi")
        stored = records.latest_per_game(earlier, STATE_COLUMNS)
        beats = incoming.alias("n").join(stored.alias("o"), "tag_game_id", "left").where(
            F.col("o.source").isNull()
            | (F.struct("n.ingested_at", "n.source", "n.line_no") > F.struct("o.ingested_at", "o.source", "o.line_no")))

        def side(name: str) -> DataFrame:
            return beats.where(F.col(f"{name}.source").isNotNull()).select(
                *[F.col("tag_game_id") if c == "tag_game_id" else F.col(f"{name}.{c}") for c in STATE_COLUMNS])

        self.copies.write(version, side("n"))
        self.log.write(version, _sums_of(side("n")).unionByName(_sums_of(side("o"), sign=-1)))
        self.log.commit(version, self.spark.createDataFrame([(str(v),) for v in fresh], "item string"))
        if version - base >= self.versions_per_base:
            self._write_base(version + 1, base)

    def _write_base(self, version: int, base: int) -> None:
        self.copies.write(version, records.latest_per_game(self._since_base(self.copies, base), STATE_COLUMNS))
        self.log.write(version, self._totals(base))
        self.log.commit(version, self.spark.createDataFrame([(BASE_MARK,)], "item string"))

    def _totals(self, base: int) -> DataFrame:
        columns = [c.split()[0] for c in SUMS_SCHEMA.split(", ")[1:]]
        return self._since_base(self.log, base).groupBy("player").agg(*[F.sum(c).alias(c) for c in columns])

    def metrics(self) -> DataFrame:
        totals = self._totals(self._base())
        return totals.where(F.col("games") > 0).select(
            "player", F.col("games").alias("games_played"),
            round_ratio(F.col("wins"), F.col("games")).alias("win_rate"),
            round_ratio(F.col("elo_sum"), F.col("elo_n")).alias("avg_elo"),
            round_ratio(F.col("opp_sum"), F.col("opp_n")).alias("avg_opponent_elo"),
            F.when(F.col("diff_n") > 0, F.col("diff_sum")).alias("elo_increment"))


ALERT_SCHEMA = ("player string, alerted_at timestamp, games_played long, win_rate double, "
                "avg_elo double, elo_increment long")


class SuspectAlerts:
    """Alerts raised when a player first meets the flagging rule as games stream in.

    After each batch the flagging rule runs on the current metrics with the current
    limit; players flagged for the first time get an alert stamped with the latest
    ingestion time of the batch. An alert is raised once per player.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = VersionLog(spark, f"{root.rstrip('/')}/alerts", ALERT_SCHEMA)

    def apply(self, version: int, metrics: DataFrame, batch: DataFrame) -> None:
        flagged = detect.flag_suspicious(metrics, detect.band_thresholds(metrics))
        earlier = self.log.rows().where(F.col("version") < version).select("player")
        as_of = batch.agg(F.max("ingested_at")).scalar()
        fresh = flagged.join(earlier, "player", "left_anti").select(
            "player", as_of.alias("alerted_at"), "games_played", "win_rate", "avg_elo", "elo_increment")
        self.log.write(version, fresh)
        self.log.commit(version, flagged.select("player"))

    def alerts(self) -> DataFrame:
        first = F.min_by(F.struct(*[c.split()[0] for c in ALERT_SCHEMA.split(", ")]), "version")
        return self.log.rows().groupBy("player").agg(first.alias("a")).select("a.*")
