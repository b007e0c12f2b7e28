"""Games seen from each player's side: outcome rows, histories, roster and metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibitz.functions.numeric import round_ratio

SLOW_ABOVE_SECONDS = 300


def slow_games(games: DataFrame, above: int = SLOW_ABOVE_SECONDS) -> DataFrame:
    """Games whose base time is strictly above ``above`` seconds; the increment is ignored."""
    return games.where(F.col("base_seconds") > above)


def outcome_for(side: str) -> Column:
    """1 win, 0 loss, 2 draw, null when the game has no winner, from ``side``'s view."""
    other = "black" if side == "white" else "white"
    winner = F.col("winner")
    return (F.when(winner == side, 1).when(winner == other, 0)
            .when(winner == "draw", 2).cast("int"))


def _both_sides(games: DataFrame, fields: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Two rows per game, one per side, in a single pass over the games (no union)."""
    white = F.struct(*[pair[0].alias(name) for name, pair in fields.items()])
    black = F.struct(*[pair[1].alias(name) for name, pair in fields.items()])
    return games.select(F.inline(F.array(white, black)))


def player_outcome_rows(games: DataFrame) -> DataFrame:
    """(game_id, player, opponent, outcome) for both sides of every game given."""
    return _both_sides(games, {
        "game_id": (F.col("game_id"), F.col("game_id")),
        "player": (F.col("white"), F.col("black")),
        "opponent": (F.col("black"), F.col("white")),
        "outcome": (outcome_for("white"), outcome_for("black")),
    })


def player_game_rows(games: DataFrame) -> DataFrame:
    """Both sides of every game with own and opposing rating, change, bot flag and outcome."""
    return _both_sides(games, {
        "game_id": (F.col("game_id"), F.col("game_id")),
        "player": (F.col("white"), F.col("black")),
        "opponent": (F.col("black"), F.col("white")),
        "outcome": (outcome_for("white"), outcome_for("black")),
        "player_elo": (F.col("white_elo"), F.col("black_elo")),
        "opponent_elo": (F.col("black_elo"), F.col("white_elo")),
        "rating_diff": (F.col("white_rating_diff"), F.col("black_rating_diff")),
        "opponent_rating_diff": (F.col("black_rating_diff"), F.col("white_rating_diff")),
        "is_bot": (F.col("white_is_bot"), F.col("black_is_bot")),
        "base_seconds": (F.col("base_seconds"), F.col("base_seconds")),
    })


def player_histories(outcome_rows: DataFrame) -> DataFrame:
    """Per player, three arrays aligned by position and ordered by game id.

    The arrays hold every game of the player, so this table is the one place where a
    player's whole month sits in one row. Later jobs work from the flat outcome rows.
    """
    entries = F.array_sort(F.collect_list(F.struct("game_id", "opponent", "outcome")))
    return outcome_rows.groupBy("player").agg(entries.alias("h")).select(
        "player",
        F.col("h.game_id").alias("game_ids"),
        F.col("h.opponent").alias("opponents"),
        F.col("h.outcome").alias("outcomes"),
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """One row per history entry: player, game_id, position, opponent, outcome."""
    return histories.select(
        "player",
        F.posexplode(F.arrays_zip("game_ids", "opponents", "outcomes")).alias("position", "e"),
    ).select(
        "player",
        F.col("e.game_ids").alias("game_id"),
        F.col("position").cast("int").alias("position"),
        F.col("e.opponents").alias("opponent"),
        F.col("e.outcomes").alias("outcome"),
    )


def bot_roster(player_game_rows: DataFrame) -> DataFrame:
    """Distinct players with a bot title in at least one row."""
    return player_game_rows.where(F.col("is_bot")).select("player").distinct()


def human_rows(player_game_rows: DataFrame) -> DataFrame:
    """Rows the player played untitled; their games against bots stay."""
    return player_game_rows.where(~F.col("is_bot")).drop("is_bot")


def player_metrics(human_rows: DataFrame) -> DataFrame:
    """Per player: games, win rate, mean own and opposing rating (2 decimals), rating change."""
    agg = human_rows.groupBy("player").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count(F.when(F.col("outcome") == 1, 1)).alias("wins"),
        F.sum("player_elo").alias("elo_sum"),
        F.count("player_elo").alias("elo_n"),
        F.sum("opponent_elo").alias("opp_sum"),
        F.count("opponent_elo").alias("opp_n"),
        F.sum("rating_diff").cast("long").alias("elo_increment"),
    )
    return agg.select(
        "player",
        F.col("games_played").cast("long").alias("games_played"),
        round_ratio(F.col("wins"), F.col("games_played")).alias("win_rate"),
        round_ratio(F.col("elo_sum"), F.col("elo_n")).alias("avg_elo"),
        round_ratio(F.col("opp_sum"), F.col("opp_n")).alias("avg_opponent_elo"),
        "elo_increment",
    )


def split_histories(histories: DataFrame, roster: DataFrame) -> DataFrame:
    """Every history once, with kind 'bot' for roster accounts and 'human' otherwise."""
    marked = roster.select("player", F.lit(True).alias("on_roster"))
    return histories.join(marked, "player", "left").select(
        "player",
        F.when(F.col("on_roster"), "bot").otherwise("human").alias("kind"),
        "game_ids", "opponents", "outcomes",
    )
