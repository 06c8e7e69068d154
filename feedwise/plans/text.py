"""Text jobs: post embeddings and the popular words that posts open with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.operators.embedding import HashingEncoder, embed_texts
from feedwise.operators.posts import lead_word_counts, mark_lead_words
from feedwise.plans.common import tables
from feedwise.session import new_run_folder
from feedwise.sources.store import save_table


def embed_post_texts(spark: SparkSession, data_dir: str, encoder_factory=HashingEncoder) -> DataFrame:
    """One vector per post, texts truncated to 512 tokens; null text gives a null vector.

    Pass ``encoder_factory`` to use a pretrained encoder; the default is the hashing stand-in.
    """
    return embed_texts(tables(spark, data_dir).posts, "post_id", "text", encoder_factory)


def lead_word_features(spark: SparkSession, data_dir: str, words: list[str] | None = None, sentences: int = 3,
                       top: int = 10) -> DataFrame:
    """Which of the listed words each post has in its first sentences.

    By default these are the ``top`` words that most posts open with. The number of posts per word is stored as the
    table lead_word_counts in the run's folder, to choose words from by hand.
    """
    posts = tables(spark, data_dir).posts
    counts = save_table(lead_word_counts(posts, sentences), new_run_folder(spark, "lead_word_features") + "/lead_word_counts")
    if words is None:
        words = [r["word"] for r in counts.orderBy(F.desc("posts"), "word").limit(top).collect()]
    return mark_lead_words(posts, words, sentences)


LEAD_WORD_FEATURES_SQL = r"""
WITH ends AS (SELECT post_id, regexp_split_to_array(text, '[.!?][\s\p{Z}\x{85}\x0b]*|\n\n') AS parts FROM post_text),
lead AS (SELECT post_id, list_distinct(regexp_extract_all(lower(array_to_string(parts[1:3], ' ')), '[\p{L}\p{N}_]+')) AS found FROM ends),
listed AS (SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) AS place
           FROM (SELECT unnest(found) AS word FROM lead) GROUP BY word ORDER BY place LIMIT 10)
SELECT post_id, COALESCE((SELECT list(word ORDER BY place) FROM listed WHERE list_contains(lead.found, word)), []) AS lead_words FROM lead
"""
