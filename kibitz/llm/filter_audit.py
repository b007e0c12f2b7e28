"""How text filters interact: what each one removes, in every order they can run in.

Documents come as a stream of files. Four filters look at one text; the fifth fails a text
that a smaller doc_id also has, which may arrive in any batch. So the text's least id so far
is kept as state. Every document is counted by the set of filters it fails, and when a
smaller id arrives, the count of the earlier one is taken back and entered anew. Only these
counts, a few for each language, are needed to tell what any order of the filters does.

The state is a table with one row for each change of a text's least id. A batch reads it in
one pass, which costs less than a look-up for every text as long as batches are large.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibitz.llm.storage import shared_folder
from kibitz.streaming.log import VersionLog

#: The filters' letters: too few words, too few distinct ones, too many capitals, symbols, a repeated text.
FILTERS = "ABCDE"
REPEATED = "E"

STATE_SCHEMA = "text_key binary, doc_id long, part string, fails string, good boolean, toxic boolean, n long"
COUNTS_SCHEMA = "part string, fails string, good boolean, toxic boolean, n long"
CELL = ["part", "fails", "good", "toxic"]


UPPER = bytes(range(ord("A"), ord("Z") + 1))
NOT_FIRST = bytes(range(0x80, 0xC0))  # bytes that begin no character
SYMBOLS = b"#$%&*|"


def text_failures(text: bytes) -> str:
    """The letters of the filters, but for the repeated text, that a text (UTF-8) fails."""
    words = text.split()  # of bytes: at ASCII white space only
    capitals, length = len(text) - len(text.translate(None, UPPER)), len(text.translate(None, NOT_FIRST))
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * capitals > 3 * length, "D": any(s in text for s in SYMBOLS)}
    return "".join(letter for letter, failed in tests.items() if failed)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array([text_failures(t) for t in texts], pa.string())], names=["doc_id", "part", "text_key", "fails"])


def marked(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text_key, doc_id, part, fails, good, toxic of every document, without its text."""
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                         F.col("text").cast("binary").alias("text")).mapInArrow(
        _judge, "doc_id long, part string, text_key binary, fails string")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.join(known, "doc_id", "left").select(
        "text_key", "doc_id", "part", "fails", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"))


def _entries(rows: DataFrame, n: Column, repeated: bool) -> DataFrame:
    fails = F.concat("fails", F.lit(REPEATED)) if repeated else F.col("fails")
    return rows.select("part", fails.alias("fails"), "good", "toxic", n.cast("long").alias("n"))


class FilterCounts:
    """Documents counted by the filters they fail, kept current under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.marks = VersionLog(spark, f"{root}/marks", "text_key binary, doc_id long, part string, fails string, good boolean, toxic boolean")
        self.state = VersionLog(spark, f"{root}/least-ids", STATE_SCHEMA)
        self.changes = VersionLog(spark, f"{root}/changes", COUNTS_SCHEMA)

    def apply(self, version: int, docs: DataFrame, labels: DataFrame) -> None:
        """Counts a batch of documents. A batch given again under its version replaces itself,
        as only earlier versions are compared with it."""
        self.marks.write(version, marked(docs, labels))
        spark = self.marks.spark
        rows = spark.read.schema(self.marks.schema).parquet(f"{self.marks.data_path}/version={version}")
        earlier = self.state.rows(self.changes.commits()).where(F.col("version") < version)

        # Copies of a text may be a third of the batch: they meet only in aggregates that combine before the shuffle.
        arrived = rows.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
        before = earlier.groupBy("text_key").agg(F.min("doc_id").alias("earlier_id"))
        least = arrived.join(before, "text_key", "left").where("earlier_id IS NULL OR doc_id <= earlier_id")
        first = rows.join(least.select("text_key", "doc_id"), ["text_key", "doc_id"]).groupBy(
            "text_key", "doc_id", *CELL).agg(F.count(F.lit(1)).alias("n"))
        self.state.write(version, first)

        first = spark.read.schema(STATE_SCHEMA).parquet(f"{self.state.data_path}/version={version}")
        replaced = earlier.join(least.where("doc_id < earlier_id").select("text_key", F.col("earlier_id").alias("doc_id")),
                                ["text_key", "doc_id"])
        # Everything counts as repeated at first; then the least ids are taken back and entered anew.
        has_id = F.col("doc_id").isNotNull()
        changes = [_entries(rows.where(has_id), F.lit(1), True), _entries(rows.where(~has_id), F.lit(1), False),
                   _entries(first, -F.col("n"), True), _entries(first, F.col("n"), False),
                   _entries(replaced, -F.col("n"), False), _entries(replaced, F.col("n"), True)]
        total = changes[0]
        for change in changes[1:]:
            total = total.unionByName(change)
        self.changes.write(version, total.groupBy(*CELL).agg(F.sum("n").alias("n")).where("n != 0"))
        self.changes.commit(version, spark.createDataFrame([(str(version),)], "item string"))

    def counts(self) -> DataFrame:
        return self.changes.rows().groupBy(*CELL).agg(F.sum("n").alias("n"))


def filter_steps(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step of it, from ``FilterCounts.counts``.

    A part with documents has all rows, zeros included. Columns: part, filter_order, step,
    kept, removed, redundant (fail the step's filter but went earlier), unique_fails (fail no
    other), good_lost and toxic_lost (of the removed), shapley (removed by the step's filter,
    over all orders).
    """
    cells = counts.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = cells.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
    before = F.expr("length(translate(fails, substring(filter_order, 1, step - 1), '')) < length(fails)")
    here = F.contains("fails", "letter")

    def total(which: Column, n: str = "n") -> Column:
        return F.sum(F.when(which, F.col(n)).otherwise(0)).cast("long")

    table = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~before & ~here).alias("kept"), total(~before & here).alias("removed"), total(before & here).alias("redundant"),
        total(F.col("fails") == F.col("letter")).alias("unique_fails"),
        total(~before & here, "good").alias("good_lost"), total(~before & here, "toxic").alias("toxic_lost"))
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def audit_files(spark: SparkSession, docs_path: str, labels: DataFrame, batches: int = 4, root: str | None = None) -> DataFrame:
    """``filter_steps`` for the Parquet files at ``docs_path`` (doc_id, text, lang) and ``labels``
    (doc_id, quality, toxic).

    The files are taken as a stream in at most ``batches`` micro-batches, so the state is read
    no more often than that. With a ``root`` of its own, a later call takes only the files that
    are new since. A null text is empty; a null lang counts as the empty part; a row without a
    doc_id repeats nothing and is repeated by nothing, and rows that share the least doc_id of
    their text all count as the first. Other columns are ignored. No documents, no rows.
    """
    root = root or shared_folder(spark, "filter-audit")
    given = spark.read.parquet(docs_path)
    store = FilterCounts(spark, root)
    # A stream takes a single file only by a pattern, here one that matches just this path.
    pattern = re.sub(r"(\w)/*$", r"[\1]", docs_path)
    stream = (spark.readStream.schema(given.select("doc_id", "text", "lang").schema)
              .option("maxFilesPerTrigger", max(1, math.ceil(len(given.inputFiles()) / batches))).parquet(pattern))
    query = (stream.writeStream.foreachBatch(lambda batch, epoch: store.apply(epoch, batch, labels))
             .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return filter_steps(store.counts())
