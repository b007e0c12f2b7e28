"""One entry point that runs every stage of the fair-play analysis.

From the archive lines and the account-service log it parses the games once, then stores
histories, roster and metrics, band reports, flagged players and suspects, confirmed
cheaters, bot and cohort think times, cohort summaries and t-tests, and the chart tables,
each as a table of its name under one root (open them with ``sources.snapshots.TableStore``).

A later run under that root makes only what its input changed: new answers of the account
service leave the games, histories and metrics as they are. Results opened before a run keep
their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibitz.plans.stages import FairPlayStages

#: The tables of a report, with the stage that makes each.
REPORT_TABLES = {
    "build_player_histories": "histories", "player_metrics": "metrics", "band_summary": "band_summary",
    "suspect_list": "suspects", "confirmed_cheaters": "confirmed", "bot_think_times": "bot_think_times",
    "cohort_think_times": "cohort_think_times", "cohort_summary": "cohort_summary", "cohort_ttest": "cohort_ttest",
    "rating_distribution": "rating_distribution", "termination_pivot": "termination_pivot",
}


def run_report(spark: SparkSession, tables_dir: str, output_root: str | None = None,
               pgn_files: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Runs every stage; returns table_name, row_count and rebuilt (false if the table stayed as
    an earlier run left it). The archive is the folder's ``pgn_lines``, or the raw PGN files at
    ``pgn_files``; the account service's log is in ``log_dir``, by default the same folder."""
    stages = FairPlayStages(spark, tables_dir, stage_root=output_root, pgn_files=pgn_files, log_dir=log_dir)
    counts = [(name, getattr(stages, stage).count(), name in stages.made) for name, stage in REPORT_TABLES.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long, rebuilt boolean")
