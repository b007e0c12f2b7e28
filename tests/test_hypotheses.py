"""The suspicion rules against known truth, and one-sided tests of the cohorts. All players and
verdicts are made up for the tests."""

from kibitz.operators import cohorts, detect
from kibitz.plans import jobs


def test_rule_evaluation_counts_judged_players_only(spark):
    players = spark.createDataFrame([(p,) for p in ("Ann", "bob", "cy", "dee", "eve", "fay")], "player string")
    suspects = spark.createDataFrame([("Ann", True, False), ("bob", False, True), ("fay", True, True), ("gus", True, True)],
                                     "player string, flagged boolean, offender boolean")
    verdicts = spark.createDataFrame([("bob", "cleared"), ("cy", "violation"), ("dee", None), ("gus", "violation")],
                                     "player string, verdict string")
    outcomes = spark.createDataFrame([("ann", "found", True), ("bob", "found", True), ("dee", "found", False),
                                      ("eve", "missing", False)], "name_key string, status string, tos_violation boolean")
    got = {r.rule: tuple(r)[1:] for r in detect.rule_evaluation(players, suspects, verdicts, outcomes).collect()}
    assert got == {"flagged": (1, 0, 1, 2, 1.0, 0.5), "offender": (0, 1, 2, 1, 0.0, 0.0), "either": (1, 1, 1, 1, 0.5, 0.5)}
    none = detect.rule_evaluation(players.where("false"), suspects, verdicts, outcomes).collect()
    assert sorted(tuple(r)[1:] for r in none) == [(0, 0, 0, 0, None, None)] * 3


def test_one_sided_tests_halve_the_two_sided_chance(spark):
    rows = [(f"o{i}", "other", 0.4 + 0.01 * (i % 7), 1500.0 + i, float(-i)) for i in range(20)]
    rows += [(f"c{i}", "cheater", 0.6 + 0.02 * i, 1400.0 - i, None) for i in range(4)]
    table = spark.createDataFrame(rows, "player string, cohort string, win_rate double, avg_elo double, elo_increment double")
    both = {r.metric: r for r in cohorts.cohort_ttest(table).collect()}
    one = {r.metric: r for r in cohorts.one_sided_ttest(table).collect()}
    assert abs(one["win_rate"].p - both["win_rate"].p / 2) < 1e-12 and one["win_rate"].significant
    assert abs(one["avg_elo"].p - (1 - both["avg_elo"].p / 2)) < 1e-12 and not one["avg_elo"].significant
    assert (one["elo_increment"].n_cheater, one["elo_increment"].t, one["elo_increment"].p) == (0, None, None)
    assert cohorts.one_sided_ttest(table.where("false")).count() == 3


def test_jobs_over_reviewed_games(spark, data_root):
    tests = jobs.one_sided_cohort_tests(spark, f"{data_root}/sf0.01").collect()
    assert len({(r.archive, r.metric) for r in tests}) == len(tests) == 6
    assert all(r.n_cheater > 1 for r in tests if r.archive == "cases")
    rules = jobs.detection_rule_evaluation(spark, f"{data_root}/sf0.01").collect()
    totals = {r.true_positives + r.false_positives + r.false_negatives + r.true_negatives for r in rules}
    assert len(rules) == 3 and len(totals) == 1 and totals.pop() > 0
