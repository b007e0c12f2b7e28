"""The stages of a fair-play run, each built once per run and shared by later stages.

Stages are stored as tables: later stages restart from them instead of re-parsing the archive
when an executor is lost, read only the columns they need, and push their filters down to
the files. A stage that an earlier job stored from the same input is opened, not made again.
Most need the archive alone; those that also need the account service's log are made anew
when the log changes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from kibitz import __version__
from kibitz.operators import accounts, analytics, cohorts, detect, players, records, reports, think_time
from kibitz.session import checkpoint_dir
from kibitz.sources import pgn_text, tables
from kibitz.sources.snapshots import TableStore, fingerprint


class FairPlayStages:
    """Lazily built stages over one folder of input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: bool = True,
                 bucket_lines: int = records.DEFAULT_BUCKET_LINES, stage_root: str | None = None,
                 archives: tuple[str, ...] = ("pgn_lines",), pgn_files: str | None = None, log_dir: str | None = None):
        """Stages go to ``stage_root``, by default the folder that the session setting
        ``spark.kibitz.tables.dir`` names, or else one under ``spark.checkpoint.dir``.
        Without ``store`` they stay plans. The archive is made of the folder's tables named in
        ``archives``, or of the raw PGN files at ``pgn_files``. The account service's log is in
        ``log_dir``, by default the same folder."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store
        self.bucket_lines = bucket_lines
        self.stage_root = stage_root or spark.conf.get("spark.kibitz.tables.dir", None)
        self.archives = archives
        self.pgn_files = pgn_files
        self.log_dir = log_dir or tables_dir
        self.made: set[str] = set()  # tables that this run did not find

    @cached_property
    def tables(self) -> TableStore:
        """Where the run's tables are, those of other archives than ``pgn_lines`` apart."""
        root = self.stage_root
        if root is None:
            shared = checkpoint_dir(self.spark)
            if shared is None:
                raise RuntimeError("name a folder for tables in spark.kibitz.tables.dir or spark.checkpoint.dir")
            root = f"{shared.rstrip('/')}/tables"
        own = "pgn_files" if self.pgn_files is not None else "-".join(self.archives)
        return TableStore(self.spark, root if own == "pgn_lines" else f"{root.rstrip('/')}/{own}")

    @cached_property
    def archive_key(self) -> str:
        """Stands for the archive's files and for how this version of the library reads them."""
        files = [self.pgn_files] if self.pgn_files is not None else [
            tables.table_path(self.tables_dir, name) for name in self.archives]
        return fingerprint(self.spark, files, __version__)

    @cached_property
    def log_key(self) -> str:
        files = [tables.table_path(self.log_dir, name) for name in ("lookup_batches", "account_replies")]
        return fingerprint(self.spark, files, self.archive_key)

    def keep(self, name: str, make: Callable[[], DataFrame], with_log: bool = False) -> DataFrame:
        """The table ``name`` if it was stored from the same input, or else what ``make`` gives,
        stored under that name. ``with_log``: the input includes the account service's log."""
        if not self.store:
            return make()
        key = self.log_key if with_log else self.archive_key
        found = self.tables.find(name, key)
        if found is None:
            self.made.add(name)
            found = self.tables.write(name, make(), key)
        return found

    # -- inputs
    @cached_property
    def pgn_lines(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [tables.read_archive(self.spark, self.tables_dir, name) for name in self.archives])

    @cached_property
    def lookup_batches(self) -> DataFrame:
        return tables.read_lookup_batches(self.spark, self.log_dir)

    @cached_property
    def account_replies(self) -> DataFrame:
        return tables.read_account_replies(self.spark, self.log_dir)

    # -- archive
    @cached_property
    def record_fields(self) -> DataFrame:
        if self.pgn_files is not None:
            return pgn_text.pgn_record_fields(self.spark, self.pgn_files)
        return records.record_fields(self.pgn_lines, self.bucket_lines)

    def parsed(self, name: str) -> DataFrame:
        """The games, or the records that can't become games. Both are made in one pass."""
        if not self.store:
            return {"games": records.parse_games_from_fields, "quarantine": records.quarantine}[name](self.record_fields)
        found = self.tables.find(name, self.archive_key)
        if found is None:
            self.made |= set(records.PARSED_TABLES)
            self.tables.write_together(records.games_and_quarantine(self.record_fields), "table", records.PARSED_TABLES, self.archive_key)
            found = self.tables.find(name, self.archive_key)
        return found

    @cached_property
    def games(self) -> DataFrame:
        return self.parsed("games")

    @cached_property
    def clocks(self) -> DataFrame:
        """Every game's clock readings in seconds, so that think times need no move text."""
        return self.keep("clocks", lambda: think_time.game_clocks(self.games))

    @cached_property
    def slow_games(self) -> DataFrame:
        return players.slow_games(self.games)

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.parsed("quarantine")

    # -- players
    @cached_property
    def player_outcome_rows(self) -> DataFrame:
        return players.player_outcome_rows(self.slow_games)

    @cached_property
    def player_game_rows(self) -> DataFrame:
        return players.player_game_rows(self.slow_games)

    @cached_property
    def histories(self) -> DataFrame:
        return self.keep("build_player_histories", lambda: players.player_histories(self.player_outcome_rows))

    @cached_property
    def bot_roster(self) -> DataFrame:
        return self.keep("bot_roster", lambda: players.bot_roster(self.player_game_rows))

    @cached_property
    def metrics(self) -> DataFrame:
        return self.keep("player_metrics", lambda: players.player_metrics(players.human_rows(self.player_game_rows)))

    # -- detection
    @cached_property
    def thresholds(self) -> DataFrame:
        return detect.band_thresholds(self.metrics)

    @cached_property
    def flagged(self) -> DataFrame:
        return self.keep("flagged", lambda: detect.order_flagged(detect.flag_suspicious(self.metrics, self.thresholds)))

    @cached_property
    def band_summary(self) -> DataFrame:
        return self.keep("band_summary", lambda: detect.band_summary(self.metrics))

    @cached_property
    def offenders(self) -> DataFrame:
        return detect.infraction_offenders(self.slow_games)

    @cached_property
    def suspects(self) -> DataFrame:
        return self.keep("suspect_list", lambda: detect.suspects(self.flagged, self.offenders))

    # -- account service
    @cached_property
    def reply_accounts(self) -> DataFrame:
        return accounts.parse_account_replies(self.account_replies)

    @cached_property
    def lookup_outcomes(self) -> DataFrame:
        return accounts.lookup_outcomes(self.lookup_batches, self.account_replies)

    @cached_property
    def confirmed(self) -> DataFrame:
        return self.keep("confirmed_cheaters", lambda: accounts.confirmed_cheaters(self.suspects, self.lookup_outcomes), with_log=True)

    # -- cohorts and think time
    @cached_property
    def cohort_metrics(self) -> DataFrame:
        return cohorts.cohort_metrics(self.metrics, self.confirmed)

    @cached_property
    def side_think_time(self) -> DataFrame:
        return think_time.side_think_time(self.clocks)

    @cached_property
    def bot_think_times(self) -> DataFrame:
        return self.keep("bot_think_times", lambda: think_time.bot_think_times(self.side_think_time, self.bot_roster))

    @cached_property
    def cohort_think_times(self) -> DataFrame:
        return self.keep("cohort_think_times", lambda: think_time.cohort_think_times(
            self.side_think_time, self.bot_roster, self.confirmed), with_log=True)

    # -- reports
    @cached_property
    def lookup_requests(self) -> DataFrame:
        return self.keep("lookup_requests", lambda: accounts.request_batches(self.suspects))

    @cached_property
    def cohort_summary(self) -> DataFrame:
        return self.keep("cohort_summary", lambda: cohorts.cohort_summary(self.cohort_metrics), with_log=True)

    @cached_property
    def cohort_ttest(self) -> DataFrame:
        return self.keep("cohort_ttest", lambda: cohorts.cohort_ttest(self.cohort_metrics), with_log=True)

    @cached_property
    def rating_distribution(self) -> DataFrame:
        return self.keep("rating_distribution", lambda: reports.rating_distribution(self.metrics))

    @cached_property
    def termination_pivot(self) -> DataFrame:
        return self.keep("termination_pivot", lambda: reports.termination_pivot(self.slow_games))

    # -- all games, both sides
    @cached_property
    def sides(self) -> DataFrame:
        return analytics.game_sides(self.games)

    @cached_property
    def bands(self) -> DataFrame:
        return detect.rating_bands(self.metrics)

    @cached_property
    def bot_own_side(self) -> DataFrame:
        return think_time.bot_own_side(self.side_think_time, self.bot_roster)

    @cached_property
    def labelled_move_times(self) -> DataFrame:
        return think_time.labelled_move_times(self.clocks, self.bot_roster, self.confirmed)
