"""Parquet tables: the inputs of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PGN_LINES_SCHEMA = "source string, line_no long, line string, ingested_at timestamp"
LOOKUP_BATCHES_SCHEMA = "batch_id long, sent_at timestamp, names string"
CASE_VERDICTS_SCHEMA = "player string, decided_at timestamp, verdict string"
ACCOUNT_REPLIES_SCHEMA = ("batch_id long, attempt int, received_at timestamp, "
                          "status int, body string")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A stored table. With a schema, columns are read by name and nothing is inferred."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every `*.parquet` file under a folder, at any depth, as one table."""
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(root))


def read_archive(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of PGN text lines: ``pgn_lines``, or ``case_lines`` with the games under review."""
    return scan_parquet(spark, table_path(tables_dir, name), PGN_LINES_SCHEMA)


def read_pgn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, tables_dir, "pgn_lines")


def read_case_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(tables_dir, "case_verdicts"), CASE_VERDICTS_SCHEMA)


def read_lookup_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(tables_dir, "lookup_batches"), LOOKUP_BATCHES_SCHEMA)


def read_account_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(tables_dir, "account_replies"), ACCOUNT_REPLIES_SCHEMA)
