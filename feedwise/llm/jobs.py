"""The corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedwise.llm import decontaminate, jaccard, langid, packing, personal, repeats, scoring, secrets, tokencount


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents' keys."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", langid.fold(F.col("doc_id"), 4) == 2)
    model = langid.train(docs.where(~F.col("held_out")))
    return langid.identify(docs.select("doc_id", "text", "held_out"), model).drop("text")


def _joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    """The number of spans of one kind, as n_kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed rules, a digest of their spans, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(docs)).drop("text")
    rules = ["assign", "access", "hex"]
    counts = [_count("secrets", k) for k in rules]
    own = F.filter("secrets", lambda s: s["kind"].isin(rules))
    return found.select("doc_id", *counts, F.sha2(_joined_spans(own), 256).alias("base_sha256"),
                        _joined_spans(F.col("secrets")).alias("spans"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    basic = ["email", "ip", "card", "phone"]
    found = personal.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [_count("findings", k) for k in basic]
    own = F.filter("findings", lambda s: s["kind"].isin(basic))
    return found.select("doc_id", *counts, F.sha2(_joined_spans(own), 256).alias("base_sha256"),
                        _joined_spans(F.col("findings")).alias("spans"))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of the documents' keys."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = langid.fold(F.col("doc_id"), 5) == 1
    return scoring.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages of 20 words that stand earlier in the corpus; digests of what is left."""
    kept = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited: a row per document and item."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 1,024 tokens: the place and a checksum of every piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer).drop("ids")


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokencount.count_tokens(_table(spark, data_dir, "documents"), tokenizer)
