"""Post features: text length, the first ten elements of the post vector, and popular words in the lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedwise.functions.text import distinct_words, lead, text_length
from feedwise.schemas import EMBEDDING_COLUMNS


def embedding_columns(embedding: Column, n: int = 10) -> list[Column]:
    """Elements 0..n-1 as bert_embedding_<i>; null past the end of a shorter or null vector."""
    return [F.get(embedding, i).cast("float").alias(EMBEDDING_COLUMNS[i]) for i in range(n)]


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One vector row per post (repeated rows of a post are copies)."""
    return vectors.dropDuplicates(["post_id"])


def post_feature_table(posts: DataFrame, vectors: DataFrame, with_embeddings: bool = True) -> DataFrame:
    """Each post with length in code points and, optionally, ten vector elements."""
    base = posts.select("post_id", "text", "topic", text_length(F.col("text")).cast("int").alias("length"))
    if not with_embeddings:
        return base
    return (base.join(distinct_vectors(vectors), "post_id", "left")
            .select("post_id", "text", "topic", "length", *embedding_columns(F.col("embedding"))))


def _lead_words(sentences: int) -> Column:
    if sentences < 1:
        raise ValueError(f"sentences must be at least 1, got {sentences}")
    return distinct_words(F.array_join(lead(F.col("text"), sentences), " "))


def lead_word_counts(posts: DataFrame, sentences: int = 3) -> DataFrame:
    """(word, posts): how many posts have the word in their first sentences."""
    return posts.select(F.explode(_lead_words(sentences)).alias("word")).groupBy("word").agg(F.count("*").alias("posts"))


def mark_lead_words(posts: DataFrame, words: list[str], sentences: int = 3) -> DataFrame:
    """(post_id, lead_words): those of ``words`` that a post's first sentences hold, in the order of the list.

    Case does not matter. A post without text has none.
    """
    listed = F.array(*[F.lit(w) for w in words]).cast("array<string>")
    found = F.filter(listed, lambda word: F.array_contains(F.col("_lead"), F.lower(word)))
    none = F.array().cast("array<string>")
    return (posts.select("post_id", F.coalesce(_lead_words(sentences), none).alias("_lead"))
            .select("post_id", found.alias("lead_words")))
