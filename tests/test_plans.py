"""Plan shapes that matter at scale: no Python workers, pushed-down filters, one scan."""

from kibitz.operators import think_time
from kibitz.plans import jobs
from kibitz.plans.stages import FairPlayStages


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python_workers(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    for job in (jobs.player_metrics, jobs.suspect_list, jobs.cohort_think_times, jobs.split_pgn_records):
        plan = _plan(job(spark, tables_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_base_time_filter_reaches_the_stored_games_scan(spark, data_root, scratch):
    out = f"{scratch}/games_by_base"
    stored = jobs.export_games_by_time_control(spark, f"{data_root}/sf0.001", output_dir=out)
    plan = _plan(think_time.think_time_games(stored))
    assert "PartitionFilters: [isnotnull(base_seconds" in plan and "= 600" in plan


def test_both_sides_come_from_one_scan(spark, data_root):
    stages = FairPlayStages(spark, f"{data_root}/sf0.001")
    plan = _plan(stages.player_game_rows)
    assert plan.count("Scan") == 1 and "Union" not in plan


def test_think_times_are_read_from_stored_clocks(spark, data_root):
    stages = FairPlayStages(spark, f"{data_root}/sf0.001")
    plan = _plan(stages.side_think_time)
    assert "movetext" not in plan and "PushedFilters: [IsNotNull(base_seconds), EqualTo(base_seconds,600)" in plan
