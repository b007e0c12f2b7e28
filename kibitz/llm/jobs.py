"""One job for each corpus operation, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.llm import (article_text, embedding_links, filter_audit, minhash, mixing, pieces_trie, quality,
                        suffix_index, token_counts, token_files, toxicity)
from kibitz.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents, with source weights 1, 2, 3 in turn, takes of each."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents; returns fingerprints of what reads back."""
    return token_files.token_file_digests(_table(spark, tables_dir, "documents"), _tokenizer(TOKENIZER_FILE))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels (by crc32 of the
    id); ``held_out`` marks the fifth that was never learned from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with those over 1,024 marked."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer(TOKENIZER_FILE))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all documents; those labelled as good are the trusted texts."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality.judge_quality(docs, quality.fit_log_ratios(docs, labels.where("quality = 1")))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without strings of 100 bytes that occur earlier."""
    return suffix_index.remove_repeats(_table(spark, tables_dir, "documents"))


def link_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings with the same label, at a cosine of 0.93 or more."""
    return embedding_links.similar_embeddings(_table(spark, tables_dir, "embeddings"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, with whether they decode to the same text."""
    return pieces_trie.encode_texts(_table(spark, tables_dir, "documents"), _tokenizer(PIECE_MODEL))


def extract_page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts, comments and markup."""
    return article_text.extract_articles(_table(spark, tables_dir, "pages"))


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from all documents, by language, in every order they can run in."""
    return filter_audit.audit_files(spark, table_path(tables_dir, "documents"), _table(spark, tables_dir, "labels"))
