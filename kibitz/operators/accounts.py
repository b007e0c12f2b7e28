"""The account service: request batches, logged replies, lookup outcomes, confirmations.

The service takes up to 300 names per request, joined by a comma and a space, and
answers with a JSON array holding one object per known account. Everything here is
a DataFrame job: batches are numbered without a global sort, replies are parsed with
``from_json``, and a live lookup runs inside tasks through ``mapInPandas``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_SIZE = 300
NAME_SEPARATOR = ", "


def request_batches(players: DataFrame, size: int = BATCH_SIZE, column: str = "player") -> DataFrame:
    """Every distinct name in exactly one batch of at most ``size`` names; ceil(n / size)
    batches numbered 0, 1, ...; payload = the batch's names in byte order joined by ', '.

    Names are spread over about n / size hash blocks; a row number inside each block and
    the running block sizes give every name a position 0..n-1, so no task sorts all names.
    """
    names = players.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    n = names.agg(F.count(F.lit(1))).scalar()
    blocks = F.greatest(F.lit(1), F.ceil(n / F.lit(size)))
    blocked = names.withColumn("block", F.pmod(F.xxhash64("name"), blocks))
    ranked = blocked.withColumn(
        "r", F.row_number().over(Window.partitionBy("block").orderBy("name")))
    sizes = ranked.groupBy("block").agg(F.max("r").alias("block_size"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))
                           .alias("offset"))
    placed = ranked.join(offsets, "block").select(
        "name", ((F.col("offset") + F.col("r") - 1) / F.lit(size)).cast("int").alias("batch"))
    return placed.groupBy("batch").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.array_join(F.array_sort(F.collect_list("name")), NAME_SEPARATOR).alias("payload"),
    )


def requested_names(lookup_batches: DataFrame) -> DataFrame:
    """(batch_id, name, name_key) for every piece of every request body."""
    pieces = lookup_batches.select(
        "batch_id", F.explode(F.split("names", ",")).alias("piece"))
    return pieces.select("batch_id", F.trim("piece").alias("name")).where(F.col("name") != "") \
        .withColumn("name_key", F.lower("name"))


def good_replies(account_replies: DataFrame) -> DataFrame:
    """Replies with status 200 whose body is a JSON array of objects, each logged once."""
    once = account_replies.dropDuplicates(["batch_id", "attempt"])
    parsed = once.where(F.col("status") == 200).select(
        "batch_id", "attempt", "received_at",
        # Inside brackets, text after the array is an error or makes a second element.
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).alias("whole"))
    parsed = parsed.where(F.size(F.try_variant_get("whole", "$", "array<variant>")) == 1).select(
        "batch_id", "attempt", "received_at", F.try_variant_get("whole", "$[0]", "array<variant>").alias("objects"))
    return parsed.where(F.col("objects").isNotNull() & F.forall(
        "objects", lambda o: F.coalesce(F.schema_of_variant(o).startswith("OBJECT"), F.lit(False))))


def reply_accounts(good: DataFrame) -> DataFrame:
    """One row per good reply and returned account object with a username."""
    each = good.select("batch_id", "attempt", "received_at", F.explode("objects").alias("o"))
    is_text = F.schema_of_variant(F.try_variant_get("o", "$.username", "variant")) == "STRING"
    return each.where(is_text).select(
        "batch_id", "attempt", "received_at",
        *[F.try_variant_get("o", f"$.{name}", kind).alias(name) for name, kind in (
            ("username", "string"), ("title", "string"), ("disabled", "boolean"), ("tosViolation", "boolean"))]
    ).select(
        "batch_id", "attempt", "received_at", "username",
        F.lower("username").alias("name_key"),
        F.coalesce("tosViolation", F.lit(False)).alias("tos_violation"),
        F.coalesce("disabled", F.lit(False)).alias("disabled"),
        "title",
    )


def parse_account_replies(account_replies: DataFrame) -> DataFrame:
    return reply_accounts(good_replies(account_replies))


def lookup_outcomes(lookup_batches: DataFrame, account_replies: DataFrame) -> DataFrame:
    """Per lower-cased requested name: a spelling, how many requests asked for it, and
    whether the service answered ('found', 'missing' or 'unanswered') with its flags."""
    requested = requested_names(lookup_batches)
    good = good_replies(account_replies)
    accounts = reply_accounts(good)

    asked = requested.groupBy("name_key").agg(
        F.min("name").alias("name"), F.count_distinct("batch_id").alias("batches"))
    pairs = requested.select("batch_id", "name_key").distinct()
    answered = pairs.join(good.select("batch_id").distinct(), "batch_id") \
        .select("name_key").distinct().withColumn("answered", F.lit(True))
    latest = F.max_by(F.struct("tos_violation", "disabled"),
                      F.struct("received_at", "batch_id", "attempt"))
    found = pairs.join(accounts, ["batch_id", "name_key"]).groupBy("name_key").agg(
        latest.alias("flags"))

    joined = asked.join(found, "name_key", "left").join(answered, "name_key", "left")
    is_found = F.col("flags").isNotNull()
    return joined.select(
        "name_key", "name", "batches",
        F.when(is_found, "found").when(F.col("answered"), "missing").otherwise("unanswered")
        .alias("status"),
        F.coalesce(F.col("flags.tos_violation"), F.lit(False)).alias("tos_violation"),
        F.coalesce(F.col("flags.disabled"), F.lit(False)).alias("disabled"),
    )


def confirmed_cheaters(suspects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Suspects the service found and marks as violators, in the archive's spelling."""
    violators = outcomes.where((F.col("status") == "found") & F.col("tos_violation")) \
        .select("name_key")
    return suspects.select("player").withColumn("name_key", F.lower("player")) \
        .join(violators, "name_key", "left_semi").select("player").distinct()


def suspect_statuses(suspects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each suspect (player, flagged, offender) with 'confirmed', 'cleared', 'missing',
    'unanswered' or 'never_asked'."""
    status = F.when(F.col("status") != "found", F.col("status")) \
        .when(F.col("tos_violation"), "confirmed").otherwise("cleared")
    known = outcomes.select("name_key", status.alias("known"))
    return suspects.withColumn("name_key", F.lower("player")).join(known, "name_key", "left").select(
        "player", "flagged", "offender", F.coalesce("known", F.lit("never_asked")).alias("status"))


def is_account_list(body: str | None) -> bool:
    """Whether a reply's body is a whole JSON array of objects."""
    try:
        objects = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(objects, list) and all(isinstance(o, dict) for o in objects)


def account_status(accounts: DataFrame) -> DataFrame:
    """Per account: the latest answer (received_at, batch_id, attempt) and when it was seen.

    Every column is a max, min or distinct count, so merging replies in any order, in
    any number of runs, with repeats, gives the same table.
    """
    once = accounts.dropDuplicates(["name_key", "batch_id", "attempt"])
    latest = F.max_by(F.struct("username", "tos_violation", "disabled", "title"),
                      F.struct("received_at", "batch_id", "attempt"))
    out = once.groupBy("name_key").agg(
        latest.alias("a"),
        F.min("received_at").alias("first_seen_at"),
        F.max("received_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("replies"),
    )
    return out.select("name_key", "a.username", "a.tos_violation", "a.disabled", "a.title",
                      "first_seen_at", "last_seen_at", "replies")


def lookup_accounts(players: DataFrame, fetch: Callable[[str], tuple[int, str]],
                    batch_size: int = BATCH_SIZE, max_attempts: int = 4,
                    backoff_seconds: float = 1.0, concurrency: int = 1) -> DataFrame:
    """Ask the account service about ``players`` from the executors.

    Returns the good replies as logged rows: batch_id, attempt, received_at, status, body. Store
    the result before reusing it, since a recomputed plan would ask again; ``LookupLedger`` does,
    and resumes a lookup that was stopped.
    """
    return send_requests(request_batches(players, batch_size), fetch, max_attempts, backoff_seconds, concurrency).drop("names")


def send_requests(batches: DataFrame, fetch: Callable[[str], tuple[int, str]], max_attempts: int = 4,
                  backoff_seconds: float = 1.0, concurrency: int = 1) -> DataFrame:
    """Sends every request (batch, payload) and returns its good reply beside its names.

    ``fetch(payload) -> (status, body)`` is the caller's transport; it must be importable
    on the workers. Each request is retried until it gets status 200 with a whole JSON array,
    waiting longer each time, also when ``fetch`` raises a time-out or connection error; after
    ``max_attempts`` the task fails, and Spark's own task retry takes over. ``concurrency``
    partitions bound the number of requests in flight.
    """
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for batch, payload in zip(frame["batch"], frame["payload"]):
                for attempt in range(1, max_attempts + 1):
                    try:
                        status, body = fetch(payload)
                    except OSError as error:
                        status, body = repr(error), None
                    if status == 200 and is_account_list(body):
                        rows.append((int(batch), payload, attempt, pd.Timestamp.now(tz="UTC"), status, body))
                        break
                    if attempt == max_attempts:
                        raise RuntimeError(
                            f"account service failed batch {batch} after {attempt} attempts "
                            f"(last status {status})")
                    time.sleep(backoff_seconds * 2 ** (attempt - 1))
            yield pd.DataFrame(rows, columns=["batch_id", "names", "attempt", "received_at", "status", "body"])

    schema = "batch_id long, names string, attempt int, received_at timestamp, status int, body string"
    return batches.repartition(concurrency).select("batch", "payload").mapInPandas(ask, schema)
