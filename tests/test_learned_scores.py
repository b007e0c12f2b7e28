"""Learned scores: what they find, and that no player's own label reaches the score."""

import pytest
from pyspark.sql import functions as F

from kibitz.operators import learn
from kibitz.plans import jobs
from kibitz.plans.stages import FairPlayStages
from kibitz.sources import tables


def area_under_curve(rows):
    """Share of pairs (positive, negative) whose scores are in order; ties count half."""
    ones, zeros = ([r.score for r in rows if r.label == want] for want in (1.0, 0.0))
    assert ones and zeros
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_reviewed_violators_score_higher(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    scores = jobs.cheater_classifier(spark, tables_dir)
    assert scores.columns == ["archive", "player", "labelled", "score"]
    verdicts = learn.verdict_labels(tables.read_case_verdicts(spark, tables_dir))
    judged = scores.where("archive = 'cases'").join(verdicts, "player")
    assert judged.where("NOT labelled").isEmpty() and area_under_curve(judged.collect()) >= 0.75
    assert scores.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
    regular = sum(FairPlayStages(spark, tables_dir, archives=(a,)).metrics.where("games_played > 10").count() for a in ("pgn_lines", "case_lines"))
    assert scores.count() == scores.select("archive", "player").distinct().count() == regular


def test_titled_bots_score_higher(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    scores = jobs.untitled_bot_detector(spark, tables_dir)
    titled = scores.join(learn.title_labels(jobs.parse_games(spark, tables_dir)), "player")
    assert area_under_curve(titled.collect()) >= 0.9
    assert {r.player for r in scores.where("on_roster").collect()} <= {r.player for r in jobs.bot_roster(spark, tables_dir).collect()}


def test_a_players_own_label_leaves_the_score_as_it_is(spark):
    # Made up: half the players win more.
    rows = spark.range(200).select(F.concat(F.lit("p"), "id").alias("player"), (F.col("id") % 2 + F.rand(3)).alias("x"),
                                   (F.col("id") % 2).cast("double").alias("label"))
    turned = rows.withColumn("label", F.when(F.col("player") == "p7", 1 - F.col("label")).otherwise(F.col("label")))
    before, after = ({r.player: r.score for r in learn.fold_scores(t, ["x"]).collect()} for t in (rows, turned))
    assert before["p7"] == pytest.approx(after["p7"], abs=1e-12) and before != after


def test_without_labels_nothing_is_learned(spark):
    rows = spark.range(20).selectExpr("string(id) AS player", "double(id) AS x", "CAST(NULL AS DOUBLE) AS label")
    assert {r.score for r in learn.fold_scores(rows, ["x"]).collect()} == {0.5}
