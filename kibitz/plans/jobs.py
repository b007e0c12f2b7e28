"""One job per named result. Each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding ``pgn_lines.parquet`` and, for the account jobs,
``lookup_batches.parquet`` and ``account_replies.parquet``. Jobs store the tables they make
in the folder that the session setting ``spark.kibitz.tables.dir`` names, or else in one under
``spark.checkpoint.dir``, as snapshots (see ``sources.snapshots``): a later job on the same
input opens them instead of parsing the archive again, and a result opened before stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.operators import (accounts, analytics, archive, cohorts, detect, graph, investigations, players,
                              records, reports, think_time)
from kibitz.operators import learn
from kibitz.plans import report_run
from kibitz.plans.stages import FairPlayStages
from kibitz.sources import pgn_text, tables
from kibitz.sources.snapshots import TableStore
from kibitz.streaming.ledger import LookupLedger
from kibitz.streaming.status import StatusStore


# ---------------------------------------------------------------- archive
def split_pgn_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's lines reassembled into one row per PGN record."""
    return records.split_records(tables.read_pgn_lines(spark, tables_dir))


def extract_pgn_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag name/value pairs of every record; a repeated tag keeps its later value."""
    return records.extract_tags(tables.read_pgn_lines(spark, tables_dir))


def parse_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per distinct GameId: the base table of every later job."""
    return FairPlayStages(spark, tables_dir).games


def import_pgn_files(spark: SparkSession, pgn_files: str) -> DataFrame:
    """The games of a folder of raw PGN files. Stores the games, the records that cannot become
    games, the player histories and the player metrics, as the jobs on archive lines do."""
    stages = FairPlayStages(spark, pgn_files, pgn_files=pgn_files)
    stages.histories, stages.metrics
    return stages.games.drop("line_no")


def clean_archive_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every game once, in its latest form, published as one PGN file per UTC day of play.

    Returns the file, position, game_id and text of every game. The files go to a new folder
    within ``output_dir`` (by default beside the stored tables). When all are written,
    the table ``clean_archive_files`` names that folder in place of the earlier export's.
    """
    stages = FairPlayStages(spark, tables_dir)
    texts = stages.keep("clean_archive_export", lambda: archive.clean_texts(records.split_records(stages.pgn_lines), stages.games))
    apart = texts.select("file", "position", F.concat(F.when(F.col("position") > 1, "\n").otherwise(""), "text").alias("text"))
    written = pgn_text.write_text_files(apart, output_dir or f"{stages.tables.root}/clean_archive", ["position"])
    stages.tables.write("clean_archive_files", spark.createDataFrame([(written,)], "folder string"))
    return texts


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become games, with the reason, instead of dropping them."""
    return FairPlayStages(spark, tables_dir).quarantine


def archive_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: lines, repeated rows, CRLF lines, records, invalid and duplicated records."""
    stages = FairPlayStages(spark, tables_dir)
    return archive.archive_quality(stages.pgn_lines, stages.record_fields)


def duplicate_game_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games exported more than once, with whether their copies are identical."""
    lines = tables.read_pgn_lines(spark, tables_dir)
    return archive.duplicate_game_exports(records.record_fields(lines, with_fingerprint=True))


def result_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose later export changed the result or termination (adjudications)."""
    return archive.result_corrections(FairPlayStages(spark, tables_dir).record_fields)


def late_game_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games first exported well after the day they were played."""
    stages = FairPlayStages(spark, tables_dir)
    return archive.late_game_arrivals(stages.record_fields, stages.games)


# ---------------------------------------------------------------- players
def player_outcome_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slow game from both sides with the outcome for that side."""
    return FairPlayStages(spark, tables_dir).player_outcome_rows


def player_game_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slow game from both sides with ratings, rating changes, bot flag and outcome."""
    return FairPlayStages(spark, tables_dir).player_game_rows


def build_player_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's slow-game history: game ids, opponents and outcomes, by game id."""
    return FairPlayStages(spark, tables_dir).histories


def explode_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The histories back as one row per player and game, with the position in the arrays."""
    return players.explode_histories(FairPlayStages(spark, tables_dir).histories)


def bot_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that played at least one slow game under a bot title."""
    return FairPlayStages(spark, tables_dir).bot_roster


def player_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player monthly metrics over human slow-game rows, stored beside the bot roster."""
    stages = FairPlayStages(spark, tables_dir)
    stages.bot_roster
    return stages.metrics


def split_bot_human_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histories labelled 'bot' for roster accounts and 'human' for everyone else."""
    stages = FairPlayStages(spark, tables_dir)
    return stages.keep("split_histories", lambda: players.split_histories(stages.histories, stages.bot_roster))


def rating_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill band of each player from the rounded mean rating."""
    return detect.rating_bands(FairPlayStages(spark, tables_dir).metrics)


# ---------------------------------------------------------------- detection
def band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band: exact percentiles, max, mean and deviation of win rate and rating change."""
    return FairPlayStages(spark, tables_dir).band_summary


def approx_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The band summary with approximate percentiles, for very large months."""
    return detect.band_summary(FairPlayStages(spark, tables_dir).metrics, exact=False)


def band_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagging limits taken from the advanced band."""
    return FairPlayStages(spark, tables_dir).thresholds


def flag_suspicious_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who win and gain rating suspiciously fast, highest win rate first."""
    # The stored files are in this order too, but a read may begin with any of them.
    return detect.order_flagged(FairPlayStages(spark, tables_dir).flagged)


def infraction_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who lost slow games ended for a rules infraction."""
    return FairPlayStages(spark, tables_dir).offenders


def suspect_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged players and infraction offenders merged into one suspect list, stored
    beside the band reports."""
    stages = FairPlayStages(spark, tables_dir)
    stages.band_summary
    return stages.suspects


# ---------------------------------------------------------------- account service
def account_lookup_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suspects grouped into account-service requests of at most 300 names."""
    return FairPlayStages(spark, tables_dir).lookup_requests


def parse_account_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged service answers as one row per returned account."""
    return FairPlayStages(spark, tables_dir).reply_accounts


def account_lookup_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every name asked about: found, missing or unanswered, and the flags returned."""
    return FairPlayStages(spark, tables_dir).lookup_outcomes


def confirmed_cheaters(spark: SparkSession, tables_dir: str,
                       fetch: Callable[[str], tuple[int, str]] | None = None) -> DataFrame:
    """Suspects the account service marks as terms-of-service violators, stored beside the
    requests that ask about them.

    The answers come from the service's log or, with ``fetch``, from the service itself (see
    ``live_account_lookup``).
    """
    stages = FairPlayStages(spark, tables_dir)
    if fetch is None:
        stages.lookup_requests
        return stages.confirmed
    found = live_account_lookup(spark, tables_dir, fetch).where("status = 'confirmed'")
    return stages.tables.write("confirmed_cheaters_live", found.select("player"))


def live_account_lookup(spark: SparkSession, tables_dir: str, fetch: Callable[[str], tuple[int, str]], **asking) -> DataFrame:
    """Asks the account service about every suspect and returns what it says of each.

    ``fetch(payload) -> (status, body)`` sends one request of up to 300 names from a task.
    Answers are kept in a ledger beside the stored tables: a run that was stopped goes on where
    it ended. ``asking`` goes to ``LookupLedger.ask``.
    """
    stages = FairPlayStages(spark, tables_dir)
    ledger = LookupLedger(spark, f"{stages.tables.root}/account_ledger/{stages.archive_key}")
    ledger.ask(stages.suspects, fetch, **asking)
    outcomes = accounts.lookup_outcomes(ledger.requests(), ledger.replies())
    return accounts.suspect_statuses(stages.suspects, outcomes)


def suspect_lookup_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every suspect with what the account service said, and the requests still to send."""
    stages = FairPlayStages(spark, tables_dir)
    stages.confirmed
    found = accounts.suspect_statuses(stages.suspects, stages.lookup_outcomes)
    unasked = found.where(F.col("status").isin("unanswered", "never_asked"))
    requests = stages.keep("open_requests", lambda: accounts.request_batches(unasked), with_log=True)
    numbered = requests.select(F.col("batch").alias("request"), F.explode(
        F.split("payload", accounts.NAME_SEPARATOR)).alias("player"))
    return stages.keep("suspect_lookups", lambda: found.join(numbered, "player", "left"), with_log=True)


def account_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account status from the service's answers, the latest answer winning."""
    stages = FairPlayStages(spark, tables_dir)
    store = StatusStore(spark, f"{stages.tables.root}/account_status/{stages.log_key}")
    if store.log.last_version() < 0:
        store.merge(stages.account_replies)
    return store.status()


# ---------------------------------------------------------------- cohorts
def cohort_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of players with more than ten games, labelled cheater or other."""
    return FairPlayStages(spark, tables_dir).cohort_metrics


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each cohort."""
    return cohorts.cohort_counts(FairPlayStages(spark, tables_dir).cohort_metrics)


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort: percentiles, mean and deviation of win rate, mean rating, rating change."""
    return FairPlayStages(spark, tables_dir).cohort_summary


def cohort_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-sample t-tests of other minus cheater for the three metrics."""
    return FairPlayStages(spark, tables_dir).cohort_ttest


def cohort_welch_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-tests of other minus cheater, two-sided and one-sided."""
    return cohorts.cohort_welch_ttest(FairPlayStages(spark, tables_dir).cohort_metrics)


def one_sided_cohort_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cheaters' means are higher, in the month's archive and among reviewed players."""
    month = FairPlayStages(spark, tables_dir).cohort_metrics
    cases = FairPlayStages(spark, tables_dir, archives=("case_lines",))
    reviewed = cohorts.judged_metrics(cases.metrics, tables.read_case_verdicts(spark, tables_dir))
    return cohorts.one_sided_ttest(month).select(F.lit("month").alias("archive"), "*").unionByName(
        cohorts.one_sided_ttest(reviewed).select(F.lit("cases").alias("archive"), "*"))


def detection_rule_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the suspicion rules, over the month's and the reviewed games."""
    stages = FairPlayStages(spark, tables_dir, archives=("pgn_lines", "case_lines"))
    return detect.rule_evaluation(stages.histories, stages.suspects, tables.read_case_verdicts(spark, tables_dir),
                                  stages.lookup_outcomes)


def results_above_expectation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each player's results exceed what the ratings predict."""
    return analytics.results_above_expectation(FairPlayStages(spark, tables_dir).sides)


def player_engine_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean engine-judged loss per move of each player in analysed games."""
    return analytics.engine_accuracy(FairPlayStages(spark, tables_dir).games)


def cohort_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human histories labelled as confirmed cheater or other."""
    stages = FairPlayStages(spark, tables_dir)
    split = players.split_histories(stages.histories, stages.bot_roster)
    humans = split.where(F.col("kind") == "human")
    return cohorts.label_cohort(humans, stages.confirmed).select("player", "cohort", "game_ids")


# ---------------------------------------------------------------- think time
def clock_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clock reading of each game in seconds, split by side."""
    return think_time.clock_table(FairPlayStages(spark, tables_dir).clocks)


def game_move_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and side, the time spent on each move."""
    return think_time.move_time_table(FairPlayStages(spark, tables_dir).clocks)


def game_think_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of each side's move times in every 600-second game."""
    return think_time.game_think_time(FairPlayStages(spark, tables_dir).clocks)


def bot_think_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Think-time statistics of every 600-second game of each roster account."""
    return FairPlayStages(spark, tables_dir).bot_think_times


def cohort_think_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each human's own think-time statistics per 600-second game, by cohort."""
    return FairPlayStages(spark, tables_dir).cohort_think_times


def think_time_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled t-tests of other minus cheater for per-game think-time mean and spread."""
    return cohorts.think_time_ttest(FairPlayStages(spark, tables_dir).cohort_think_times)


# ---------------------------------------------------------------- chart tables
def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per whole mean-rating value."""
    return FairPlayStages(spark, tables_dir).rating_distribution.orderBy("avg_elo")


def termination_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow games by base time and termination."""
    return FairPlayStages(spark, tables_dir).termination_pivot


def chart_points_from_stored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points of the rating and infraction charts, from the report tables as stored."""
    stages = FairPlayStages(spark, tables_dir)
    stages.rating_distribution, stages.termination_pivot
    stored = [tables.scan_parquet_tree(spark, stages.tables.folder(name))
              for name in ("rating_distribution", "termination_pivot")]
    return reports.chart_points(*map(reports.fill_and_truncate, stored))


def top_infraction_time_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten base times with the most games ended by a rules infraction."""
    pivot = reports.termination_pivot(FairPlayStages(spark, tables_dir).slow_games)
    return reports.top_infraction_time_controls(pivot)


def export_games_by_time_control(spark: SparkSession, tables_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """Slow games written with one folder per base time, read back from there.

    The table ``slow_games_by_base_seconds`` is stored under ``output_dir``, by default beside
    the other tables. A later filter on base_seconds reads only the matching folder. Each task
    writes the games of few base times, and those of a common one are split over many tasks.
    """
    stages = FairPlayStages(spark, tables_dir)
    store = TableStore(spark, output_dir) if output_dir else stages.tables
    slow = stages.slow_games.hint("rebalance", "base_seconds")
    return store.write("slow_games_by_base_seconds", slow, partition_by=["base_seconds"]).select(*records.GAME_COLUMNS)


# ---------------------------------------------------------------- analytics over all games
def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results between every pair of players who met."""
    return analytics.head_to_head(FairPlayStages(spark, tables_dir).games)


def win_farming_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs where one player keeps beating the same opponent and banks rating from it."""
    return analytics.win_farming_pairs(FairPlayStages(spark, tables_dir).games)


def upset_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, wins against opponents rated at least 400 points higher."""
    return analytics.upset_wins(FairPlayStages(spark, tables_dir).sides)


def abandonment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, how often games are lost by abandoning or on time."""
    return analytics.abandonment_rates(FairPlayStages(spark, tables_dir).sides)


def opening_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results by opening code."""
    return analytics.opening_results(FairPlayStages(spark, tables_dir).games)


def time_control_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, results and terminations per time control."""
    return analytics.time_control_results(FairPlayStages(spark, tables_dir).games)


def rating_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's rating path over the month."""
    return analytics.rating_trajectories(FairPlayStages(spark, tables_dir).sides)


def longest_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive wins per player."""
    return analytics.longest_win_streaks(FairPlayStages(spark, tables_dir).sides)


def bot_game_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily game volume and the share of games involving bots."""
    stages = FairPlayStages(spark, tables_dir)
    return analytics.bot_game_share_daily(stages.games, stages.sides)


def player_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games and results per player and UTC day."""
    return analytics.player_daily_activity(FairPlayStages(spark, tables_dir).sides)


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's games split into sessions at pauses over 30 minutes."""
    return analytics.player_sessions(FairPlayStages(spark, tables_dir).sides)


def rating_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating points each player lost to confirmed cheaters."""
    stages = FairPlayStages(spark, tables_dir)
    return analytics.rating_refunds(stages.sides, stages.confirmed)


def cheater_exposure_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each skill band met and lost to confirmed cheaters in slow games."""
    stages = FairPlayStages(spark, tables_dir)
    return analytics.cheater_exposure_by_band(stages.player_game_rows, stages.bands, stages.confirmed)


def player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per player: roster, metrics, band, suspicion and account status."""
    s = FairPlayStages(spark, tables_dir)
    return analytics.player_profiles(s.histories, s.bot_roster, s.metrics, s.bands, s.suspects,
                                     s.lookup_outcomes, s.confirmed)


def clock_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose clock readings are impossible under their own time control."""
    return analytics.clock_anomalies(FairPlayStages(spark, tables_dir).clocks)


def approx_daily_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per day, with exact game counts."""
    stages = FairPlayStages(spark, tables_dir)
    return analytics.approx_daily_distinct_players(stages.games, stages.sides)


def approx_top_players_by_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most active players by games played."""
    return analytics.top_players_by_games(FairPlayStages(spark, tables_dir).sides)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of game ratings in slow games."""
    return analytics.approx_rating_quantiles(FairPlayStages(spark, tables_dir).player_game_rows)


# ---------------------------------------------------------------- think-time comparisons
def think_time_cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Think-time level and steadiness of bots, confirmed cheaters and other humans."""
    stages = FairPlayStages(spark, tables_dir)
    rows = think_time.summary_rows(stages.bot_own_side, stages.cohort_think_times)
    return think_time.think_time_cohort_summary(rows)


def low_variance_thinkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Humans whose move times stay as steady as a typical bot's."""
    stages = FairPlayStages(spark, tables_dir)
    return think_time.low_variance_thinkers(stages.bot_own_side, stages.cohort_think_times)


def think_time_by_move_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average time per move by move number for bots, cheaters and other humans."""
    return think_time.think_time_by_move_number(FairPlayStages(spark, tables_dir).labelled_move_times)


def move_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of single move times by cohort."""
    return think_time.move_time_histogram(FairPlayStages(spark, tables_dir).labelled_move_times)


# ---------------------------------------------------------------- whole run
def fair_play_report_run(spark: SparkSession, tables_dir: str,
                         output_root: str | None = None, pgn_files: str | None = None) -> DataFrame:
    """Every stage from the archive and the service log to the final reports.

    The archive is the folder's ``pgn_lines``, or the raw PGN files at ``pgn_files``.
    Without ``output_root`` the tables are those of the other jobs.
    """
    return report_run.run_report(spark, tables_dir, output_root, pgn_files).select("table_name", "row_count")


def player_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of the who-played-whom graph over all games."""
    return graph.connected_components(FairPlayStages(spark, tables_dir).games)


# ---------------------------------------------------------------- learned scores
def cheater_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of cheating for every regular human of the month's and the reviewed games,
    learned from confirmed violators, the player's own label left out."""
    month, cases = FairPlayStages(spark, tables_dir), FairPlayStages(spark, tables_dir, archives=("case_lines",))
    features = [s.keep("cheater_features", lambda s=s: learn.cheater_features(s.metrics, s.side_think_time, s.sides))
                for s in (month, cases)]
    return learn.cheater_scores(*features, month.lookup_outcomes, tables.read_case_verdicts(spark, tables_dir))


def untitled_bot_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot-likeness of every account from move timing, learned from titled bots, the player's own
    title left out."""
    s = FairPlayStages(spark, tables_dir)
    features = s.keep("timing_features", lambda: learn.timing_features(s.clocks))
    return learn.bot_scores(features, s.games, s.bot_roster)


def think_time_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player-game scored for unusually fast, unusually steady move timing."""
    return analytics.think_time_anomaly_scores(FairPlayStages(spark, tables_dir).clocks)


def collusion_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that play mostly each other, with results and rating inside."""
    return analytics.collusion_rings(FairPlayStages(spark, tables_dir).games)


# ---------------------------------------------------------------- closer looks
def simultaneous_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with several games running at the same moment."""
    return investigations.simultaneous_games(FairPlayStages(spark, tables_dir).clocks)


def sudden_form_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game after which each player's results rose most against expectation."""
    return investigations.sudden_form_changes(FairPlayStages(spark, tables_dir).sides)


def tournament_standings_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tournament's standings, with and without confirmed cheaters and their games."""
    stages = FairPlayStages(spark, tables_dir)
    return investigations.tournament_standings(stages.games, stages.confirmed)


def open_review_dossiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evidence on every account whose fair-play review is still open, from the month's and the
    reviewed games."""
    stages = FairPlayStages(spark, tables_dir, archives=("pgn_lines", "case_lines"))
    return investigations.review_dossiers(tables.read_case_verdicts(spark, tables_dir), stages.sides, stages.games,
                                          stages.side_think_time, stages.flagged)
