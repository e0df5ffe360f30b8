"""Data jobs over the text tables; each takes a session and the folder of the tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ritma.llm import bpe, decontamination, line_quality, near_duplicates, repeats, rules, secrets, token_files
from ritma.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as compressed token files and read them back."""
    path = work_path(spark, "token-files", uuid.uuid4().hex)
    token_files.write_token_files(
        _table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json")
    )
    return token_files.read_checksums(spark, path)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = _table(spark, folder, "documents")
    return rules.apply_rules(docs, rules.order_rules(docs)).drop("failed_rule")


def _of_kinds(secrets_column: str, *kinds: str) -> Column:
    return F.filter(secrets_column, lambda s: s["kind"].isin(*kinds))


def _spans(secrets_column: str, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of the secrets of some kinds, joined by commas."""
    return F.array_join(
        F.transform(_of_kinds(secrets_column, *kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the plain kinds, and all spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))
    plain = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(F.size(_of_kinds("secrets", kind)).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(_spans("secrets", plain), 256).alias("base_sha256"),
        _spans("secrets", secrets.KINDS).alias("spans"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of the training."""
    docs = _table(spark, folder, "documents")
    model = line_quality.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    return line_quality.score_documents(docs, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one holds."""
    return repeats.repeat_digests(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's set size and the smallest id of its group of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return decontamination.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
