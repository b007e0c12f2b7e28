"""DuckDB statements of what the jobs in ``kibitz.plans.jobs`` return.

They restate each result from its definition over the input tables, registered as
views ``pgn_lines``, ``lookup_batches`` and ``account_replies``, with none of the
Spark code's structure (a record's start, for example, is a plain running maximum
over the whole file). Tests compare every job with its statement. Each constant is
a full statement; shared steps are common table expressions joined in below.
"""

from __future__ import annotations

_TAG_RE = r'^\[([A-Za-z0-9_]+) "(.*)"\]$'

_RECORD_TAGS = {
    "GameId": "game_id", "White": "white", "Black": "black", "Result": "result",
    "WhiteElo": "white_elo", "BlackElo": "black_elo", "WhiteRatingDiff": "white_rating_diff",
    "BlackRatingDiff": "black_rating_diff", "WhiteTitle": "white_title",
    "BlackTitle": "black_title", "TimeControl": "time_control", "ECO": "eco",
    "Termination": "termination", "Event": "event", "UTCDate": "utc_date", "UTCTime": "utc_time",
}

_tag_columns = ",\n    ".join(
    f"arg_max(value, line_no) FILTER (WHERE tag = '{tag}') AS raw_{col}"
    for tag, col in _RECORD_TAGS.items())

# Lines (copies once, one trailing CR removed), their record, tag name and value.
RECORD_LINES_CTE = f"""
lines AS (
  SELECT DISTINCT source, line_no, ingested_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM pgn_lines
),
marked AS (
  SELECT *, max(CASE WHEN starts_with(line, '[Event "') THEN line_no END)
              OVER (PARTITION BY source ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
  FROM lines
),
tagged AS (
  SELECT source, rec, line_no, line, ingested_at,
         CASE WHEN regexp_matches(line, '{_TAG_RE}') THEN regexp_extract(line, '{_TAG_RE}', 1) END AS tag,
         CASE WHEN regexp_matches(line, '{_TAG_RE}') THEN regexp_extract(line, '{_TAG_RE}', 2) END AS value,
         NOT regexp_matches(line, '{_TAG_RE}') AND NOT regexp_matches(line, '^\\s*$') AS is_move
  FROM marked WHERE rec IS NOT NULL
)"""

# One row per record: raw tag values, presence of required tags, move lines, reason.
FIELDS_CTE = RECORD_LINES_CTE + f""",
fields0 AS (
  SELECT source, rec AS line_no, max(ingested_at) AS ingested_at,
    arg_min(line, line_no) AS first_line,
    {_tag_columns},
    coalesce(bool_or(tag = 'GameId'), false) AS has_game_id,
    coalesce(bool_or(tag = 'White'), false) AS has_white,
    coalesce(bool_or(tag = 'Black'), false) AS has_black,
    coalesce(bool_or(tag = 'Result'), false) AS has_result,
    count(*) FILTER (WHERE is_move) AS n_moves,
    string_agg(line, ' ' ORDER BY line_no) FILTER (WHERE is_move) AS moves
  FROM tagged GROUP BY source, rec
),
fields AS (
  SELECT *,
    CASE WHEN NOT has_game_id THEN 'missing_game_id'
         WHEN NOT (has_white AND has_black) THEN 'missing_player'
         WHEN NOT has_result THEN 'missing_result'
         WHEN n_moves = 0 THEN 'no_moves' END AS reason,
    trim(regexp_replace(trim(regexp_replace(coalesce(moves, ''), '\\s+', ' ', 'g')),
                        '(^|\\s)(1-0|0-1|1/2-1/2|\\*)$', '')) AS movetext
  FROM fields0
),
valid AS (SELECT * FROM fields WHERE reason IS NULL)"""

_TC_OK = "regexp_matches(raw_time_control, '^[^+]*\\+[^+]*$')"
_BASE = "TRY_CAST(split_part(raw_time_control, '+', 1) AS INTEGER)"
_INC = "TRY_CAST(split_part(raw_time_control, '+', 2) AS INTEGER)"

GAMES_CTE = FIELDS_CTE + f""",
kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY raw_game_id
                             ORDER BY ingested_at DESC, source DESC, line_no DESC) = 1
),
games AS (
  SELECT raw_game_id AS game_id, raw_white AS white, raw_black AS black, raw_result AS result,
    CASE raw_result WHEN '1-0' THEN 'white' WHEN '0-1' THEN 'black'
                    WHEN '1/2-1/2' THEN 'draw' END AS winner,
    TRY_CAST(raw_white_elo AS INTEGER) AS white_elo,
    TRY_CAST(raw_black_elo AS INTEGER) AS black_elo,
    TRY_CAST(raw_white_rating_diff AS INTEGER) AS white_rating_diff,
    TRY_CAST(raw_black_rating_diff AS INTEGER) AS black_rating_diff,
    coalesce(raw_white_title = 'BOT', false) AS white_is_bot,
    coalesce(raw_black_title = 'BOT', false) AS black_is_bot,
    CASE WHEN {_TC_OK} AND {_BASE} IS NOT NULL AND {_INC} IS NOT NULL THEN {_BASE} END AS base_seconds,
    CASE WHEN {_TC_OK} AND {_BASE} IS NOT NULL AND {_INC} IS NOT NULL THEN {_INC} END AS increment,
    raw_eco AS eco, raw_termination AS termination, raw_event AS event,
    TRY_STRPTIME(raw_utc_date || ' ' || raw_utc_time, '%Y.%m.%d %H:%M:%S') AS played_at,
    movetext, source, line_no
  FROM kept
)"""

PLAYERS_CTE = GAMES_CTE + """,
slow AS (SELECT * FROM games WHERE base_seconds > 300),
pgr AS (
  SELECT game_id, white AS player, black AS opponent,
         CASE winner WHEN 'white' THEN 1 WHEN 'black' THEN 0 WHEN 'draw' THEN 2 END AS outcome,
         white_elo AS player_elo, black_elo AS opponent_elo,
         white_rating_diff AS rating_diff, black_rating_diff AS opponent_rating_diff,
         white_is_bot AS is_bot, base_seconds
  FROM slow
  UNION ALL
  SELECT game_id, black, white,
         CASE winner WHEN 'black' THEN 1 WHEN 'white' THEN 0 WHEN 'draw' THEN 2 END,
         black_elo, white_elo, black_rating_diff, white_rating_diff, black_is_bot, base_seconds
  FROM slow
),
roster AS (SELECT DISTINCT player FROM pgr WHERE is_bot),
metrics0 AS (
  SELECT player, count(*) AS n, count(*) FILTER (WHERE outcome = 1) AS w,
         sum(player_elo) AS es, count(player_elo) AS en,
         sum(opponent_elo) AS os, count(opponent_elo) AS on_,
         sum(rating_diff) AS elo_increment
  FROM pgr WHERE NOT is_bot GROUP BY player
),
metrics AS (
  SELECT player, n AS games_played,
    ((200 * w + n) // (2 * n)) / 100.0 AS win_rate,
    CASE WHEN en > 0 THEN sign(es) * ((200 * abs(es) + en) // (2 * en)) / 100.0 END AS avg_elo,
    CASE WHEN on_ > 0 THEN sign(os) * ((200 * abs(os) + on_) // (2 * on_)) / 100.0 END AS avg_opponent_elo,
    CAST(elo_increment AS BIGINT) AS elo_increment
  FROM metrics0
),
banded AS (
  SELECT *, CASE WHEN avg_elo <= 1100 THEN 'beginner' WHEN avg_elo <= 1900 THEN 'intermediate'
                 WHEN avg_elo > 1900 THEN 'advanced' END AS band
  FROM metrics
),
thresholds AS (
  SELECT CAST(quantile_disc(win_rate, 0.75) AS DOUBLE) AS win_rate_limit,
         quantile_disc(elo_increment, 0.75) + stddev_samp(elo_increment) AS elo_increment_limit,
         count(*) AS advanced_players
  FROM banded WHERE band = 'advanced'
),
flagged AS (
  SELECT m.* FROM metrics m, thresholds t
  WHERE m.games_played > 10 AND m.win_rate >= t.win_rate_limit
    AND m.elo_increment > 6 * m.games_played AND m.elo_increment < 10 * m.games_played
),
offenders AS (
  SELECT DISTINCT CASE winner WHEN 'white' THEN black WHEN 'black' THEN white END AS player
  FROM slow WHERE termination = 'Rules infraction' AND winner IN ('white', 'black')
),
suspects AS (
  SELECT player, bool_or(f) AS flagged, bool_or(o) AS offender FROM (
    SELECT player, true AS f, false AS o FROM flagged
    UNION ALL SELECT player, false, true FROM offenders) GROUP BY player
)"""

ACCOUNTS_CTE = """
requested AS (
  SELECT batch_id, trim(piece) AS name, lower(trim(piece)) AS name_key
  FROM (SELECT batch_id, unnest(string_split(names, ',')) AS piece FROM lookup_batches)
  WHERE trim(piece) <> ''
),
replies_once AS (
  SELECT DISTINCT ON (batch_id, attempt) * FROM account_replies
),
good AS (
  SELECT batch_id, attempt, received_at, body FROM replies_once
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                              lambda x: json_type(x) = 'OBJECT')), true)
),
objects AS (
  SELECT batch_id, attempt, received_at, o.username, lower(o.username) AS name_key,
         coalesce(o.tosViolation, false) AS tos_violation,
         coalesce(o.disabled, false) AS disabled, o.title
  FROM (SELECT batch_id, attempt, received_at,
               unnest(json_transform(body, '[{"username":"VARCHAR","tosViolation":"BOOLEAN","disabled":"BOOLEAN","title":"VARCHAR"}]')) AS o
        FROM good)
  WHERE o.username IS NOT NULL
),
outcomes AS (
  SELECT a.name_key, a.name, a.batches,
    CASE WHEN f.name_key IS NOT NULL THEN 'found' WHEN ans.name_key IS NOT NULL THEN 'missing'
         ELSE 'unanswered' END AS status,
    coalesce(f.tos_violation, false) AS tos_violation, coalesce(f.disabled, false) AS disabled
  FROM (SELECT name_key, min(name) AS name, count(DISTINCT batch_id) AS batches
        FROM requested GROUP BY name_key) a
  LEFT JOIN (
    SELECT r.name_key, arg_max(o.tos_violation, (o.received_at, o.batch_id, o.attempt)) AS tos_violation,
           arg_max(o.disabled, (o.received_at, o.batch_id, o.attempt)) AS disabled
    FROM (SELECT DISTINCT batch_id, name_key FROM requested) r
    JOIN objects o ON o.batch_id = r.batch_id AND o.name_key = r.name_key
    GROUP BY r.name_key) f ON f.name_key = a.name_key
  LEFT JOIN (
    SELECT DISTINCT r.name_key FROM requested r WHERE r.batch_id IN (SELECT batch_id FROM good)
  ) ans ON ans.name_key = a.name_key
)"""

CONFIRMED_CTE = PLAYERS_CTE + "," + ACCOUNTS_CTE + """,
confirmed AS (
  SELECT DISTINCT s.player FROM suspects s JOIN outcomes o ON o.name_key = lower(s.player)
  WHERE o.status = 'found' AND o.tos_violation
),
cohort_metrics AS (
  SELECT m.player, CASE WHEN c.player IS NOT NULL THEN 'cheater' ELSE 'other' END AS cohort,
         m.win_rate, m.avg_elo, m.elo_increment
  FROM metrics m LEFT JOIN confirmed c ON c.player = m.player
  WHERE m.games_played > 10
)"""

_CLK = "'%clk (\\d+:\\d+:\\d+)'"

THINK_CTE = CONFIRMED_CTE + f""",
readings AS (
  SELECT game_id, base_seconds, increment, white, black,
    list_transform(regexp_extract_all(movetext, {_CLK}, 1),
      lambda x: CAST(split_part(x, ':', 1) AS INTEGER) * 3600 + CAST(split_part(x, ':', 2) AS INTEGER) * 60
           + CAST(split_part(x, ':', 3) AS INTEGER)) AS readings
  FROM games
),
sides AS (
  SELECT *, list_filter(readings, lambda x, i: i % 2 = 1) AS white_clock,
            list_filter(readings, lambda x, i: i % 2 = 0) AS black_clock
  FROM readings
),
times AS (
  SELECT *,
    CASE WHEN len(white_clock) < 2 THEN []::INTEGER[] ELSE
      list_transform(range(2, len(white_clock) + 1), lambda k: abs(white_clock[k] - white_clock[k - 1])) END AS white_times,
    CASE WHEN len(black_clock) < 2 THEN []::INTEGER[] ELSE
      list_transform(range(2, len(black_clock) + 1), lambda k: abs(black_clock[k] - black_clock[k - 1])) END AS black_times
  FROM sides
),
think AS (
  SELECT game_id, base_seconds, white, black,
    CASE WHEN len(white_times) >= 2 THEN list_avg(white_times) ELSE 0 END AS white_mean,
    CASE WHEN len(white_times) >= 2 THEN list_stddev_samp(white_times) ELSE 0 END AS white_stddev,
    CASE WHEN len(black_times) >= 2 THEN list_avg(black_times) ELSE 0 END AS black_mean,
    CASE WHEN len(black_times) >= 2 THEN list_stddev_samp(black_times) ELSE 0 END AS black_stddev
  FROM times WHERE base_seconds = 600
),
think_sides AS (
  SELECT white AS player, game_id, base_seconds, white_mean, white_stddev, black_mean, black_stddev,
         white_mean AS mean, white_stddev AS stddev FROM think
  UNION ALL
  SELECT black, game_id, base_seconds, white_mean, white_stddev, black_mean, black_stddev,
         black_mean, black_stddev FROM think
),
cohort_think AS (
  SELECT CASE WHEN c.player IS NOT NULL THEN 'cheater' ELSE 'other' END AS cohort,
         t.player, t.game_id, t.mean, t.stddev
  FROM think_sides t LEFT JOIN confirmed c ON c.player = t.player
  WHERE t.player NOT IN (SELECT player FROM roster)
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


SPLIT_PGN_RECORDS_SQL = _with(RECORD_LINES_CTE, r"""
SELECT source, rec AS line_no, CAST(count(*) AS INTEGER) AS n_lines,
  regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '(\n\s*)+$', '') AS text,
  max(ingested_at) AS ingested_at
FROM tagged GROUP BY source, rec""")

EXTRACT_PGN_TAGS_SQL = _with(RECORD_LINES_CTE, """
SELECT source, rec AS line_no, tag, arg_max(value, line_no) AS value
FROM tagged WHERE tag IS NOT NULL GROUP BY source, rec, tag""")

PARSE_GAMES_SQL = _with(GAMES_CTE, "SELECT * FROM games")

QUARANTINE_BAD_RECORDS_SQL = _with(FIELDS_CTE, """
SELECT source, line_no, reason, first_line FROM fields WHERE reason IS NOT NULL""")

PLAYER_OUTCOME_ROWS_SQL = _with(PLAYERS_CTE, "SELECT game_id, player, opponent, outcome FROM pgr")
PLAYER_GAME_ROWS_SQL = _with(PLAYERS_CTE, "SELECT * FROM pgr")
BOT_ROSTER_SQL = _with(PLAYERS_CTE, "SELECT player FROM roster")
PLAYER_METRICS_SQL = _with(PLAYERS_CTE, "SELECT * FROM metrics")
RATING_BANDS_SQL = _with(PLAYERS_CTE, "SELECT player, avg_elo, band FROM banded")
BAND_THRESHOLDS_SQL = _with(PLAYERS_CTE, "SELECT * FROM thresholds")
FLAG_SUSPICIOUS_PLAYERS_SQL = _with(
    PLAYERS_CTE, "SELECT * FROM flagged ORDER BY win_rate DESC, player")
INFRACTION_OFFENDERS_SQL = _with(PLAYERS_CTE, "SELECT player FROM offenders")
SUSPECT_LIST_SQL = _with(PLAYERS_CTE, "SELECT * FROM suspects")

BAND_SUMMARY_SQL = _with(PLAYERS_CTE, """
SELECT band, metric, count(value) AS n,
  quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.75) AS p75, max(value) AS max,
  avg(value) AS mean, stddev_samp(value) AS stddev
FROM (SELECT band, 'win_rate' AS metric, CAST(win_rate AS DOUBLE) AS value FROM banded
      UNION ALL SELECT band, 'elo_increment', CAST(elo_increment AS DOUBLE) FROM banded)
WHERE band IS NOT NULL
GROUP BY band, metric""")

BUILD_PLAYER_HISTORIES_SQL = _with(PLAYERS_CTE, """
SELECT player, list(game_id ORDER BY game_id, opponent, outcome) AS game_ids,
  list(opponent ORDER BY game_id, opponent, outcome) AS opponents,
  list(outcome ORDER BY game_id, opponent, outcome) AS outcomes
FROM pgr GROUP BY player""")

SPLIT_BOT_HUMAN_HISTORIES_SQL = _with(PLAYERS_CTE, """
SELECT h.player, CASE WHEN r.player IS NOT NULL THEN 'bot' ELSE 'human' END AS kind,
  h.game_ids, h.opponents, h.outcomes
FROM (SELECT player, list(game_id ORDER BY game_id, opponent, outcome) AS game_ids,
        list(opponent ORDER BY game_id, opponent, outcome) AS opponents,
        list(outcome ORDER BY game_id, opponent, outcome) AS outcomes
      FROM pgr GROUP BY player) h LEFT JOIN roster r ON r.player = h.player""")

EXPLODE_HISTORIES_SQL = _with(PLAYERS_CTE, """
SELECT player, game_id,
  CAST(row_number() OVER (PARTITION BY player ORDER BY game_id, opponent, outcome) - 1 AS INTEGER) AS position,
  opponent, outcome
FROM pgr""")

PARSE_ACCOUNT_REPLIES_SQL = _with(ACCOUNTS_CTE.strip(), "SELECT * FROM objects")
ACCOUNT_LOOKUP_OUTCOMES_SQL = _with(ACCOUNTS_CTE.strip(), "SELECT * FROM outcomes")
ACCOUNT_STATUS_UPSERT_SQL = _with(ACCOUNTS_CTE.strip(), """
SELECT name_key,
  arg_max(username, (received_at, batch_id, attempt)) AS username,
  arg_max(tos_violation, (received_at, batch_id, attempt)) AS tos_violation,
  arg_max(disabled, (received_at, batch_id, attempt)) AS disabled,
  arg_max(title, (received_at, batch_id, attempt)) AS title,
  min(received_at) AS first_seen_at, max(received_at) AS last_seen_at,
  count(DISTINCT (batch_id, attempt)) AS replies
FROM objects GROUP BY name_key""")

CONFIRMED_CHEATERS_SQL = _with(CONFIRMED_CTE, "SELECT player FROM confirmed")
COHORT_METRICS_SQL = _with(CONFIRMED_CTE, "SELECT * FROM cohort_metrics")
COHORT_COUNTS_SQL = _with(CONFIRMED_CTE, "SELECT cohort, count(*) AS n FROM cohort_metrics GROUP BY cohort")
COHORT_SUMMARY_SQL = _with(CONFIRMED_CTE, """
SELECT cohort, metric, count(value) AS n, quantile_disc(value, 0.25) AS p25,
  quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.75) AS p75,
  avg(value) AS mean, stddev_samp(value) AS stddev
FROM (SELECT cohort, 'win_rate' AS metric, CAST(win_rate AS DOUBLE) AS value FROM cohort_metrics
      UNION ALL SELECT cohort, 'avg_elo', CAST(avg_elo AS DOUBLE) FROM cohort_metrics
      UNION ALL SELECT cohort, 'elo_increment', CAST(elo_increment AS DOUBLE) FROM cohort_metrics)
GROUP BY cohort, metric""")
COHORT_HISTORIES_SQL = _with(CONFIRMED_CTE, """
SELECT h.player, CASE WHEN c.player IS NOT NULL THEN 'cheater' ELSE 'other' END AS cohort, h.game_ids
FROM (SELECT player, list(game_id ORDER BY game_id, opponent, outcome) AS game_ids
      FROM pgr GROUP BY player) h
LEFT JOIN confirmed c ON c.player = h.player
WHERE h.player NOT IN (SELECT player FROM roster)""")

CLOCK_READINGS_SQL = _with(THINK_CTE, "SELECT game_id, readings, white_clock, black_clock FROM sides")
GAME_MOVE_TIMES_SQL = _with(
    THINK_CTE, "SELECT game_id, base_seconds, increment, white_times, black_times FROM times")
GAME_THINK_TIME_SQL = _with(THINK_CTE, """
SELECT game_id, base_seconds, white_mean, white_stddev, black_mean, black_stddev FROM think""")
BOT_THINK_TIMES_SQL = _with(THINK_CTE, """
SELECT player, game_id, base_seconds, white_mean, white_stddev, black_mean, black_stddev
FROM think_sides WHERE player IN (SELECT player FROM roster)""")
COHORT_THINK_TIMES_SQL = _with(THINK_CTE, "SELECT * FROM cohort_think")

RATING_DISTRIBUTION_SQL = _with(PLAYERS_CTE, """
SELECT CAST(floor(avg_elo) AS BIGINT) AS avg_elo, count(*) AS count
FROM metrics WHERE avg_elo IS NOT NULL GROUP BY 1 ORDER BY 1""")

TERMINATION_PIVOT_SQL = _with(PLAYERS_CTE, """
SELECT base_seconds,
  count(*) FILTER (WHERE termination = 'Normal') AS normal,
  count(*) FILTER (WHERE termination = 'Time forfeit') AS time_forfeit,
  count(*) FILTER (WHERE termination = 'Abandoned') AS abandoned,
  count(*) FILTER (WHERE termination = 'Rules infraction') AS rules_infraction
FROM slow GROUP BY base_seconds""")

TOP_INFRACTION_TIME_CONTROLS_SQL = _with(PLAYERS_CTE, """
SELECT base_seconds, count(*) FILTER (WHERE termination = 'Rules infraction') AS rules_infraction
FROM slow GROUP BY base_seconds ORDER BY rules_infraction DESC, base_seconds LIMIT 10""")

EXPORT_GAMES_BY_TIME_CONTROL_SQL = _with(PLAYERS_CTE, "SELECT * FROM slow")

DUPLICATE_GAME_EXPORTS_SQL = _with(FIELDS_CTE + """,
tagsets AS (
  SELECT source, rec AS line_no, string_agg(tag || '=' || value, chr(10) ORDER BY tag) AS tagset
  FROM (SELECT source, rec, tag, arg_max(value, line_no) AS value
        FROM tagged WHERE tag IS NOT NULL GROUP BY source, rec, tag)
  GROUP BY source, rec
)""", """
SELECT v.raw_game_id AS game_id, CAST(count(*) AS INTEGER) AS copies,
  list_sort(list_distinct(list(v.source))) AS sources,
  count(DISTINCT t.tagset || chr(1) || v.movetext) = 1 AS same_text,
  min(v.ingested_at) AS first_ingested_at, max(v.ingested_at) AS last_ingested_at
FROM valid v JOIN tagsets t USING (source, line_no)
GROUP BY v.raw_game_id HAVING count(*) >= 2""")

RESULT_CORRECTIONS_SQL = _with(FIELDS_CTE, """
SELECT raw_game_id AS game_id,
  arg_max(raw_white, (ingested_at, source, line_no)) AS white,
  arg_max(raw_black, (ingested_at, source, line_no)) AS black,
  arg_min(raw_result, (ingested_at, source, line_no)) AS old_result,
  arg_max(raw_result, (ingested_at, source, line_no)) AS new_result,
  arg_min(raw_termination, (ingested_at, source, line_no)) AS old_termination,
  arg_max(raw_termination, (ingested_at, source, line_no)) AS new_termination
FROM valid GROUP BY raw_game_id
HAVING count(*) >= 2 AND (old_result IS DISTINCT FROM new_result
                          OR old_termination IS DISTINCT FROM new_termination)""")

LATE_GAME_ARRIVALS_SQL = _with(GAMES_CTE, """
SELECT g.game_id, g.played_at, f.first_ingested_at,
  CAST(date_diff('day', CAST(g.played_at AS DATE),
                 CAST(timezone('UTC', f.first_ingested_at) AS DATE)) - 1 AS INTEGER) AS days_late
FROM games g JOIN (
  SELECT raw_game_id AS game_id, arg_min(ingested_at, (ingested_at, source, line_no)) AS first_ingested_at
  FROM valid GROUP BY raw_game_id) f USING (game_id)
WHERE g.played_at IS NOT NULL
  AND date_diff('day', CAST(g.played_at AS DATE), CAST(timezone('UTC', f.first_ingested_at) AS DATE)) - 1 >= 1""")

ARCHIVE_QUALITY_REPORT_SQL = _with(FIELDS_CTE, """
SELECT s.source, s.lines, s.repeated_rows, s.crlf_lines,
  coalesce(r.records, 0) AS records, coalesce(r.invalid_records, 0) AS invalid_records,
  coalesce(d.duplicate_game_records, 0) AS duplicate_game_records, s.ingested_at
FROM (SELECT source, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS repeated_rows,
             count(DISTINCT CASE WHEN suffix(line, chr(13)) THEN line_no END) AS crlf_lines,
             max(ingested_at) AS ingested_at
      FROM pgn_lines GROUP BY source) s
LEFT JOIN (SELECT source, count(*) AS records, count(reason) AS invalid_records
           FROM fields GROUP BY source) r USING (source)
LEFT JOIN (SELECT source, count(*) AS duplicate_game_records FROM valid
           WHERE raw_game_id IN (SELECT raw_game_id FROM valid GROUP BY raw_game_id HAVING count(*) >= 2)
           GROUP BY source) d USING (source)""")


HOURLY_GAME_COUNTS_SQL = _with(GAMES_CTE, """
SELECT date_trunc('hour', played_at) AS hour,
  CASE WHEN base_seconds IS NULL THEN 'correspondence'
       WHEN base_seconds + 40 * increment <= 29 THEN 'ultrabullet'
       WHEN base_seconds + 40 * increment <= 179 THEN 'bullet'
       WHEN base_seconds + 40 * increment <= 479 THEN 'blitz'
       WHEN base_seconds + 40 * increment <= 1499 THEN 'rapid' ELSE 'classical' END AS speed,
  count(DISTINCT game_id) AS games
FROM games WHERE played_at IS NOT NULL GROUP BY 1, 2""")

# Jobs that keep a table current must end with the batch job's table.
SAME_AS_BATCH = {
    "incremental_archive_ingest": "parse_games",
    "streaming_game_ingest": "parse_games",
    "streaming_player_metrics": "player_metrics",
    "streaming_account_status": "account_status_upsert",
}


def statements() -> dict[str, str]:
    """Every statement, keyed by the job it describes."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    for name, batch in SAME_AS_BATCH.items():
        out[name] = out[batch]
    return out


# ---------------------------------------------------------------- analytics over all games
SIDES_CTE = CONFIRMED_CTE + """,
sides AS (
  SELECT game_id, played_at, termination, white AS player, black AS opponent,
    winner = 'white' AS won, winner = 'black' AS lost, winner = 'draw' AS drew,
    white_elo AS own_elo, black_elo AS opp_elo, white_rating_diff AS own_diff, white_is_bot AS own_bot
  FROM games
  UNION ALL
  SELECT game_id, played_at, termination, black, white,
    winner = 'black', winner = 'white', winner = 'draw',
    black_elo, white_elo, black_rating_diff, black_is_bot
  FROM games
)"""

HEAD_TO_HEAD_RECORDS_SQL = _with(GAMES_CTE, """
SELECT least(white, black) AS player_a, greatest(white, black) AS player_b, count(*) AS games,
  count(*) FILTER (WHERE (winner = 'white' AND white = least(white, black))
                      OR (winner = 'black' AND black = least(white, black))) AS a_wins,
  count(*) FILTER (WHERE (winner = 'white' AND white = greatest(white, black))
                      OR (winner = 'black' AND black = greatest(white, black))) AS b_wins,
  count(*) FILTER (WHERE winner = 'draw') AS draws,
  count(*) FILTER (WHERE white = least(white, black)) AS a_white
FROM games GROUP BY 1, 2""")

WIN_FARMING_PAIRS_SQL = _with(GAMES_CTE, """
SELECT p.winner, p.loser, g.games, p.wins, p.gained FROM (
  SELECT CASE winner WHEN 'white' THEN white ELSE black END AS winner,
         CASE winner WHEN 'white' THEN black ELSE white END AS loser,
         count(*) AS wins,
         CAST(coalesce(sum(CASE winner WHEN 'white' THEN white_rating_diff ELSE black_rating_diff END), 0) AS BIGINT) AS gained
  FROM games WHERE winner IN ('white', 'black') GROUP BY 1, 2) p
JOIN (SELECT least(white, black) AS a, greatest(white, black) AS b, count(*) AS games
      FROM games GROUP BY 1, 2) g
  ON g.a = least(p.winner, p.loser) AND g.b = greatest(p.winner, p.loser)
WHERE p.wins >= 5 AND p.wins >= 0.8 * g.games""")

UPSET_WINS_SQL = _with(SIDES_CTE, """
SELECT player, count(*) FILTER (WHERE won AND opp_elo - own_elo >= 400) AS upsets,
  count(*) AS rated_games,
  CAST(max(opp_elo - own_elo) FILTER (WHERE won AND opp_elo - own_elo >= 400) AS INTEGER) AS largest_gap
FROM sides WHERE own_elo IS NOT NULL AND opp_elo IS NOT NULL
GROUP BY player HAVING count(*) FILTER (WHERE won AND opp_elo - own_elo >= 400) > 0""")

ABANDONMENT_RATES_SQL = _with(SIDES_CTE, """
SELECT player, count(*) AS games, count(*) FILTER (WHERE lost) AS losses,
  count(*) FILTER (WHERE lost AND termination = 'Abandoned') AS abandoned_losses,
  count(*) FILTER (WHERE lost AND termination = 'Time forfeit') AS timeout_losses,
  count(*) FILTER (WHERE lost AND termination = 'Abandoned') / count(*) AS abandon_share
FROM sides GROUP BY player""")

OPENING_RESULTS_SQL = _with(GAMES_CTE, """
SELECT eco, count(*) AS games, count(*) FILTER (WHERE winner = 'white') AS white_wins,
  count(*) FILTER (WHERE winner = 'black') AS black_wins, count(*) FILTER (WHERE winner = 'draw') AS draws,
  count(*) FILTER (WHERE winner IS NULL) AS unfinished,
  (count(*) FILTER (WHERE winner = 'white') + 0.5 * count(*) FILTER (WHERE winner = 'draw')) / count(*) AS white_score
FROM games WHERE regexp_matches(eco, '^[A-E][0-9]{2}$') GROUP BY eco""")

TIME_CONTROL_RESULTS_SQL = _with(GAMES_CTE, """
SELECT base_seconds, increment, count(*) AS games, count(*) FILTER (WHERE winner = 'white') AS white_wins,
  count(*) FILTER (WHERE winner = 'black') AS black_wins, count(*) FILTER (WHERE winner = 'draw') AS draws,
  count(*) FILTER (WHERE winner IS NULL) AS unfinished,
  count(*) FILTER (WHERE termination = 'Time forfeit') AS time_forfeits,
  count(*) FILTER (WHERE termination = 'Abandoned') AS abandoned,
  count(*) FILTER (WHERE termination = 'Rules infraction') AS rules_infractions,
  count(*) FILTER (WHERE white_is_bot OR black_is_bot) AS bot_games
FROM games GROUP BY base_seconds, increment""")

RATING_TRAJECTORIES_SQL = _with(SIDES_CTE, """
SELECT player, arg_min(own_elo, (played_at, game_id)) AS first_rating,
  arg_max(own_elo, (played_at, game_id)) AS last_rating, min(own_elo) AS min_rating,
  max(own_elo) AS max_rating, count(*) AS rated_games, CAST(sum(own_diff) AS BIGINT) AS net_change
FROM sides WHERE played_at IS NOT NULL AND own_elo IS NOT NULL GROUP BY player""")

LONGEST_WIN_STREAKS_SQL = _with(SIDES_CTE, """,
ordered AS (
  SELECT player, game_id, played_at, coalesce(won, false) AS won,
    row_number() OVER (PARTITION BY player ORDER BY played_at, game_id) AS k,
    sum(CASE WHEN coalesce(won, false) THEN 0 ELSE 1 END)
      OVER (PARTITION BY player ORDER BY played_at, game_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM sides WHERE played_at IS NOT NULL
),
runs AS (
  SELECT player, grp, count(*) AS len, arg_min(played_at, k) AS started
  FROM ordered WHERE won GROUP BY player, grp
),
best AS (
  SELECT player, max(len) AS longest, arg_min(started, (-len, started)) AS started
  FROM runs GROUP BY player
)
SELECT o.player, count(*) AS games, CAST(coalesce(max(b.longest), 0) AS INTEGER) AS longest_streak,
  max(b.started) AS streak_started_at
FROM ordered o LEFT JOIN best b USING (player) GROUP BY o.player""")

BOT_GAME_SHARE_DAILY_SQL = _with(SIDES_CTE, """
SELECT d.day, d.games, d.bot_games, d.bot_vs_bot, d.bot_games / d.games AS share, p.players
FROM (SELECT CAST(played_at AS DATE) AS day, count(*) AS games,
             count(*) FILTER (WHERE white_is_bot OR black_is_bot) AS bot_games,
             count(*) FILTER (WHERE white_is_bot AND black_is_bot) AS bot_vs_bot
      FROM games WHERE played_at IS NOT NULL GROUP BY 1) d
JOIN (SELECT CAST(played_at AS DATE) AS day, count(DISTINCT player) AS players
      FROM sides WHERE played_at IS NOT NULL GROUP BY 1) p USING (day)""")

PLAYER_DAILY_ACTIVITY_SQL = _with(SIDES_CTE, """
SELECT player, CAST(played_at AS DATE) AS day, count(*) AS games,
  count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE lost) AS losses,
  count(*) FILTER (WHERE drew) AS draws, count(*) FILTER (WHERE own_bot) AS bot_games,
  CAST(floor(date_diff('second', min(played_at), max(played_at)) / 60) AS BIGINT) AS minutes_span
FROM sides WHERE played_at IS NOT NULL GROUP BY 1, 2""")

PLAYER_SESSIONS_SQL = _with(SIDES_CTE, """,
gaps AS (
  SELECT player, game_id, played_at, won, drew,
    CASE WHEN lag(played_at) OVER w IS NULL
           OR date_diff('second', lag(played_at) OVER w, played_at) > 1800 THEN 1 ELSE 0 END AS starts
  FROM sides WHERE played_at IS NOT NULL
  WINDOW w AS (PARTITION BY player ORDER BY played_at, game_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY player ORDER BY played_at, game_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps
)
SELECT player, CAST(session_no AS INTEGER) AS session_no, min(played_at) AS started_at,
  max(played_at) AS ended_at, count(*) AS games,
  CAST(count(*) FILTER (WHERE won) + 0.5 * count(*) FILTER (WHERE drew) AS DOUBLE) AS score
FROM numbered GROUP BY player, session_no""")

RATING_REFUNDS_SQL = _with(SIDES_CTE, """
SELECT player, count(*) AS games, CAST(-sum(own_diff) AS BIGINT) AS points, max(played_at) AS last_played_at
FROM sides
WHERE opponent IN (SELECT player FROM confirmed) AND player NOT IN (SELECT player FROM confirmed)
  AND own_diff < 0
GROUP BY player""")

CHEATER_EXPOSURE_BY_BAND_SQL = _with(SIDES_CTE, """
SELECT b.band, count(*) AS player_games,
  count(*) FILTER (WHERE r.opponent IN (SELECT player FROM confirmed)) AS vs_cheater,
  count(*) FILTER (WHERE r.opponent IN (SELECT player FROM confirmed) AND r.outcome = 0) AS lost_vs_cheater,
  CAST(coalesce(-sum(r.rating_diff) FILTER (WHERE r.opponent IN (SELECT player FROM confirmed)
                                              AND r.outcome = 0 AND r.rating_diff < 0), 0) AS BIGINT) AS points_lost
FROM pgr r JOIN banded b ON b.player = r.player
WHERE NOT r.is_bot AND r.player NOT IN (SELECT player FROM confirmed) AND b.band IS NOT NULL
GROUP BY b.band""")

PLAYER_PROFILES_SQL = _with(SIDES_CTE, """
SELECT h.player, h.player IN (SELECT player FROM roster) AS on_roster,
  m.games_played, m.win_rate, m.avg_elo, m.elo_increment, m.band,
  coalesce(s.flagged, false) AS flagged, coalesce(s.offender, false) AS offender,
  o.status AS lookup_status, o.tos_violation,
  h.player IN (SELECT player FROM confirmed) AS confirmed
FROM (SELECT DISTINCT player FROM pgr) h
LEFT JOIN banded m ON m.player = h.player
LEFT JOIN suspects s ON s.player = h.player
LEFT JOIN outcomes o ON o.name_key = lower(h.player)""")

CLOCK_ANOMALIES_SQL = _with(THINK_CTE, """,
checked AS (
  SELECT game_id, base_seconds, increment,
    (len(white_clock) > 0 AND white_clock[1] <> base_seconds)
      OR (len(black_clock) > 0 AND black_clock[1] <> base_seconds) AS bad_start,
    CAST(len(list_filter(range(2, len(white_clock) + 1), lambda k: white_clock[k] - white_clock[k - 1] > increment))
       + len(list_filter(range(2, len(black_clock) + 1), lambda k: black_clock[k] - black_clock[k - 1] > increment))
       AS INTEGER) AS rises
  FROM sides WHERE base_seconds IS NOT NULL AND increment IS NOT NULL AND len(readings) > 0
)
SELECT * FROM checked WHERE bad_start OR rises > 0""")

THINK_TIME_BY_MOVE_NUMBER_SQL = _with(THINK_CTE, """,
side_times AS (
  SELECT white AS player, white_times AS times FROM times WHERE base_seconds = 600
  UNION ALL SELECT black, black_times FROM times WHERE base_seconds = 600
),
labelled AS (
  SELECT CASE WHEN player IN (SELECT player FROM roster) THEN 'bot'
              WHEN player IN (SELECT player FROM confirmed) THEN 'cheater' ELSE 'other' END AS cohort,
         times FROM side_times
),
moves AS (
  SELECT cohort, CAST(generate_subscripts(times, 1) AS INTEGER) AS move_no, unnest(times) AS seconds
  FROM labelled
)
SELECT cohort, move_no, count(*) AS n, avg(seconds) AS mean_seconds, stddev_samp(seconds) AS stddev_seconds
FROM moves GROUP BY cohort, move_no""")

MOVE_TIME_HISTOGRAM_SQL = _with(THINK_CTE, """,
side_times AS (
  SELECT white AS player, white_times AS times FROM times WHERE base_seconds = 600
  UNION ALL SELECT black, black_times FROM times WHERE base_seconds = 600
),
labelled AS (
  SELECT CASE WHEN player IN (SELECT player FROM roster) THEN 'bot'
              WHEN player IN (SELECT player FROM confirmed) THEN 'cheater' ELSE 'other' END AS cohort,
         unnest(times) AS seconds FROM side_times
),
bucketed AS (
  SELECT cohort, CASE WHEN seconds = 0 THEN '0' WHEN seconds = 1 THEN '1' WHEN seconds = 2 THEN '2'
                      WHEN seconds <= 4 THEN '3-4' WHEN seconds <= 9 THEN '5-9'
                      WHEN seconds <= 19 THEN '10-19' WHEN seconds <= 59 THEN '20-59' ELSE '60+' END AS bucket
  FROM labelled
)
SELECT cohort, bucket, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
FROM bucketed GROUP BY cohort, bucket""")

_THINK_ROWS = """,
bot_rows AS (
  SELECT 'bot' AS cohort, player, game_id, mean, stddev FROM think_sides
  WHERE player IN (SELECT player FROM roster)
),
all_rows AS (SELECT * FROM bot_rows UNION ALL SELECT * FROM cohort_think)"""

THINK_TIME_COHORT_SUMMARY_SQL = _with(THINK_CTE + _THINK_ROWS, """
SELECT cohort, statistic, count(value) AS n, quantile_disc(value, 0.25) AS p25,
  quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.75) AS p75,
  avg(value) AS avg, stddev_samp(value) AS sd
FROM (SELECT cohort, 'mean' AS statistic, mean AS value FROM all_rows WHERE NOT (mean = 0 AND stddev = 0)
      UNION ALL
      SELECT cohort, 'stddev', stddev FROM all_rows WHERE NOT (mean = 0 AND stddev = 0))
GROUP BY cohort, statistic""")

LOW_VARIANCE_THINKERS_SQL = _with(THINK_CTE + _THINK_ROWS, """
SELECT player, cohort, count(*) AS games, quantile_disc(stddev / mean, 0.5) AS median_ratio
FROM cohort_think WHERE mean > 0
GROUP BY player, cohort
HAVING count(*) >= 10
   AND quantile_disc(stddev / mean, 0.5) <= (SELECT quantile_disc(stddev / mean, 0.5) FROM bot_rows WHERE mean > 0)""")


_COHORT_MOMENT_ROWS = _with(CONFIRMED_CTE, """
SELECT metric FROM (SELECT 'win_rate' AS metric, win_rate AS value FROM cohort_metrics
                    UNION ALL SELECT 'avg_elo', avg_elo FROM cohort_metrics
                    UNION ALL SELECT 'elo_increment', elo_increment FROM cohort_metrics)
GROUP BY metric""")


def _report_counts() -> str:
    parts = {
        "build_player_histories": BUILD_PLAYER_HISTORIES_SQL, "player_metrics": PLAYER_METRICS_SQL,
        "band_summary": BAND_SUMMARY_SQL, "suspect_list": SUSPECT_LIST_SQL,
        "confirmed_cheaters": CONFIRMED_CHEATERS_SQL, "bot_think_times": BOT_THINK_TIMES_SQL,
        "cohort_think_times": COHORT_THINK_TIMES_SQL, "cohort_summary": COHORT_SUMMARY_SQL,
        "cohort_ttest": _COHORT_MOMENT_ROWS, "rating_distribution": RATING_DISTRIBUTION_SQL,
        "termination_pivot": TERMINATION_PIVOT_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS row_count"
        for name, sql in parts.items())


FAIR_PLAY_REPORT_RUN_SQL = _report_counts()

RESULTS_ABOVE_EXPECTATION_SQL = _with(SIDES_CTE, """
SELECT player, count(*) AS games, sum(CASE WHEN won THEN 1.0 WHEN drew THEN 0.5 ELSE 0.0 END)::DOUBLE AS score,
  round(sum(e), 6) AS expected,
  round((sum(CASE WHEN won THEN 1.0 WHEN drew THEN 0.5 ELSE 0.0 END)::DOUBLE - sum(e)) / sqrt(sum(e * (1 - e))), 6) AS z
FROM (SELECT *, 1 / (1 + pow(10, (opp_elo - own_elo) / 400)) AS e FROM sides
      WHERE won IS NOT NULL AND own_elo IS NOT NULL AND opp_elo IS NOT NULL)
GROUP BY player""")

PLAYER_ENGINE_ACCURACY_SQL = _with(GAMES_CTE, r"""
, found AS (
  SELECT game_id, white, black, regexp_extract_all(movetext, '\[%eval ([^\]\s]+)\]', 1) AS xs FROM games
), each AS (
  SELECT game_id, white, black, generate_subscripts(xs, 1) - 1 AS place, unnest(xs) AS x FROM found
), judged AS (
  SELECT *, CASE WHEN x LIKE '#-%' THEN -1000 WHEN x LIKE '#%' THEN 1000
            ELSE greatest(-1000, least(1000, CAST(x AS DOUBLE) * 100)) END AS cp FROM each
), falls AS (
  SELECT *, lag(cp) OVER (PARTITION BY game_id ORDER BY place) - cp AS fall FROM judged
)
SELECT CASE WHEN place % 2 = 0 THEN white ELSE black END AS player, count(DISTINCT game_id) AS games,
  count(*) AS moves, avg(greatest(0, CASE WHEN place % 2 = 0 THEN fall ELSE -fall END)) AS avg_loss
FROM falls WHERE place > 0 GROUP BY 1""")

SIMULTANEOUS_GAMES_SQL = _with(THINK_CTE, """
, spans AS (
  SELECT g.game_id, g.white, g.black, epoch(g.played_at)::BIGINT AS a, epoch(g.played_at)::BIGINT
    + CASE WHEN len(white_clock) > 0 THEN greatest(0, white_clock[1] - white_clock[-1] + (len(white_clock) - 1) * g.increment) ELSE 0 END
    + CASE WHEN len(black_clock) > 0 THEN greatest(0, black_clock[1] - black_clock[-1] + (len(black_clock) - 1) * g.increment) ELSE 0 END AS b
  FROM games g JOIN sides USING (game_id)
  WHERE g.played_at IS NOT NULL AND g.base_seconds IS NOT NULL AND g.increment IS NOT NULL
), own AS (SELECT white AS player, game_id, a, b FROM spans UNION SELECT black, game_id, a, b FROM spans),
met AS (
  SELECT x.player, x.game_id, x.a, x.b, count(y.game_id) FILTER (WHERE y.game_id <> x.game_id) AS others,
    count(y.game_id) FILTER (WHERE y.a <= x.a) AS at_start
  FROM own x LEFT JOIN own y ON y.player = x.player AND x.b > x.a AND y.b > y.a AND y.a < x.b AND x.a < y.b
  GROUP BY ALL
), reach AS (
  SELECT *, max(b) OVER (PARTITION BY player ORDER BY a, b, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM met
)
SELECT player, count(*) AS games, count(*) FILTER (WHERE others > 0) AS overlapped_games, max(at_start) AS max_at_once,
  sum(greatest(0, b - greatest(a, coalesce(reached, a))))::BIGINT AS busy_seconds
FROM reach GROUP BY player""")

SUDDEN_FORM_CHANGES_SQL = _with(SIDES_CTE, """
, rated AS (
  SELECT player, played_at, game_id, CASE WHEN won THEN 1.0 WHEN drew THEN 0.5 ELSE 0.0 END::DOUBLE
    - 1 / (1 + pow(10, (opp_elo - own_elo) / 400)) AS surplus
  FROM sides WHERE won IS NOT NULL AND own_elo IS NOT NULL AND opp_elo IS NOT NULL AND played_at IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY player) AS n, avg(surplus) OVER w AS before,
    avg(surplus) OVER (PARTITION BY player ORDER BY played_at, game_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after,
    lead(played_at) OVER (PARTITION BY player ORDER BY played_at, game_id) AS changed_at
  FROM rated WINDOW w AS (PARTITION BY player ORDER BY played_at, game_id ROWS UNBOUNDED PRECEDING)
)
SELECT player, n AS games, k AS games_before, changed_at, round(after - before, 6) AS rise
FROM placed WHERE k BETWEEN 10 AND n - 10
QUALIFY row_number() OVER (PARTITION BY player ORDER BY round((after - before) * sqrt(k * (n - k) / n), 9) DESC, k) = 1""")

TOURNAMENT_STANDINGS_RESTATED_SQL = _with(CONFIRMED_CTE, """
, held AS (
  SELECT *, white NOT IN (SELECT player FROM confirmed) AND black NOT IN (SELECT player FROM confirmed) AS clean
  FROM games WHERE contains(event, ' tournament ')
), own AS (
  SELECT event, game_id, clean, white AS player, CASE winner WHEN 'white' THEN 1 WHEN 'draw' THEN 0.5 ELSE 0 END AS p FROM held
  UNION ALL
  SELECT event, game_id, clean, black, CASE winner WHEN 'black' THEN 1 WHEN 'draw' THEN 0.5 ELSE 0 END FROM held
), summed AS (
  SELECT event, player, player IN (SELECT player FROM confirmed) AS confirmed, count(DISTINCT game_id) AS games, sum(p) AS points,
    count(DISTINCT game_id) FILTER (WHERE clean) AS clean_games, coalesce(sum(p) FILTER (WHERE clean), 0) AS clean_points
  FROM own GROUP BY event, player
)
SELECT event, player, confirmed, games, points, rank() OVER (PARTITION BY event ORDER BY points DESC) AS place,
  CASE WHEN NOT confirmed THEN clean_games END AS clean_games, CASE WHEN NOT confirmed THEN clean_points END AS clean_points,
  CASE WHEN NOT confirmed THEN rank() OVER (PARTITION BY event, confirmed ORDER BY clean_points DESC) END AS clean_place
FROM summed""")

OPEN_REVIEW_DOSSIERS_SQL = _with(THINK_CTE, f"""
, steady AS (SELECT player, quantile_disc(stddev / mean, 0.5) AS steadiness FROM think_sides WHERE mean > 0 GROUP BY player),
own AS (SELECT white AS player, game_id, black AS opponent FROM games UNION SELECT black, game_id, white FROM games),
met AS (
  SELECT player, count(*) AS games,
    count(*) FILTER (WHERE opponent IN (SELECT player FROM case_verdicts WHERE verdict = 'violation')) AS violator_games
  FROM own GROUP BY player
)
SELECT v.player, coalesce(met.games, 0) AS games, e.z, a.avg_loss, steady.steadiness,
  v.player IN (SELECT player FROM flagged) AS flagged, coalesce(met.violator_games, 0) AS violator_games
FROM case_verdicts v LEFT JOIN met ON met.player = v.player LEFT JOIN steady ON steady.player = v.player
LEFT JOIN ({RESULTS_ABOVE_EXPECTATION_SQL}) e ON e.player = v.player
LEFT JOIN ({PLAYER_ENGINE_ACCURACY_SQL}) a ON a.player = v.player
WHERE v.verdict IS NULL""").replace("FROM pgn_lines", "FROM (SELECT * FROM pgn_lines UNION ALL SELECT * FROM case_lines)")
