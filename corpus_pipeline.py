"""From raw documents to training ids: five stages, each on all that the one before kept.

Toxic documents go, then near copies but for one of each group, then passages that occur
earlier. The sources are mixed to their target weights, and the mix is encoded. Every stage
is written as Parquet and read again, so a lost executor never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.llm import minhash, mixing, pieces_trie, suffix_index, toxicity
from kibitz.llm.storage import stored
from kibitz.sources.tables import table_path


def with_keys(docs: DataFrame) -> DataFrame:
    """The text and source of ``docs`` with a key as doc_id. Only equal rows share a key. All
    columns but the text also lie in the struct ``others``, where no name of theirs can clash.

    The key is the doc_id itself. Where that is null or stands for different rows, it is a
    fingerprint of the row from 2 ** 62 on, so that such rows come after the others.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"),
                       F.xxhash64(*docs.columns).alias("print"))
    shared = (rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("print").alias("low"), F.max("print").alias("high"))
              .where("low < high").select("doc_id", F.lit(True).alias("is_shared")))
    marked = rows.withColumn("is_shared", F.lit(False)) if shared.isEmpty() else rows.join(shared, "doc_id", "left")
    late = F.col("print").bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    key = F.when(F.col("doc_id").isNull() | F.coalesce("is_shared", F.lit(False)), late).otherwise(F.col("doc_id").cast("long"))
    return marked.select(key.alias("doc_id"), "text", "source", "others")


def with_own_ids(keyed: DataFrame, columns: list[str]) -> DataFrame:
    """The rows as they were before ``with_keys``, with the texts they have now."""
    return keyed.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the model learned from ``labels`` takes for toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates (runs of five words, 80%), and one
    of each set of repeated rows."""
    keyed = with_keys(docs)
    kept = minhash.near_duplicates(keyed, shingle_words=5, percent=80).where("kept").select("doc_id")
    return with_own_ids(keyed.dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes strings of 100 bytes that occur earlier out of the texts. Every row stays;
    repeated rows are one document and get the same text."""
    left = with_own_ids(suffix_index.without_repeats(with_keys(docs)), docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length(F.coalesce("text", F.lit(""))).cast(docs.schema["n_chars"].dataType))
    return left


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents, so that the sources reach their targets.
    Repeated rows count as separate documents."""
    keyed = with_keys(docs)
    copies = (mixing.mix_sources(keyed).where("copies > 0")
              .groupBy("doc_id").agg(F.sum("copies").cast("int").alias("times_taken")))
    taken = (keyed.dropDuplicates(["doc_id"]).join(copies, "doc_id")
             .withColumn("times_taken", F.explode(F.sequence(F.lit(1), "times_taken"))))
    return with_own_ids(taken, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return pieces_trie.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
