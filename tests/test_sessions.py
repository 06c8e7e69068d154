"""Visits, feature drift and lead words on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwise.functions.text import lead
from feedwise.operators.drift import feature_drift
from feedwise.operators.posts import lead_word_counts, mark_lead_words

EVENT = "event_id bigint, timestamp timestamp_ntz, user_id bigint, post_id bigint, action string"


def test_drift_runs_from_equal_to_apart_and_ignores_which_split_is_which(spark):
    rows = [("train", 1.0, 5, "a", "x"), ("train", 2.0, 5, "b", "x"), ("test", 3.0, 5, "a", "y"), ("test", 4.0, 5, "a", None), ("test", 1.0, 5, "b", "y")]
    table = spark.createDataFrame(rows, "split string, moved double, same int, some string, other string")
    swapped = table.withColumn("split", F.when(F.col("split") == "train", "test").otherwise("train"))
    for t in (table, swapped):
        found = {r.feature: round(r.drift, 9) for r in feature_drift(t, ["moved", "same"], ["some", "other"]).collect()}
        assert found == {"moved": round(2 / 3, 9), "same": 0.0, "some": round(1 / 6, 9), "other": 1.0}
    for t in (table.where("split = 'train'"), table.limit(0)):
        assert {(r.feature, r.drift) for r in feature_drift(t, ["moved", "same"], ["some"]).collect()} == {("moved", None), ("same", None), ("some", None)}


def test_leads_end_at_the_chosen_sentence(spark):
    texts = ["One. Two! Three? Four", "One.\n\nTwo\n\nThree. Four", "... Four", "ОДИН two", "", None]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id bigint, text string")
    leads = {r.post_id: r.lead for r in posts.select("post_id", lead(F.col("text"), 3).alias("lead")).collect()}
    assert leads == {0: ["One", "Two", "Three"], 1: ["One", "Two", "Three"], 2: ["", "", ""], 3: ["ОДИН two"], 4: [""], 5: None}
    marked = {r.post_id: r.lead_words for r in mark_lead_words(posts, ["four", "Two", "один", "one"]).collect()}
    assert marked == {0: ["Two", "one"], 1: ["Two", "one"], 2: [], 3: ["Two", "один"], 4: [], 5: []}
    assert {(r.word, r.posts) for r in lead_word_counts(posts, 1).collect()} == {("one", 2), ("один", 1), ("two", 1)}
    assert {r.post_id: r.lead_words for r in mark_lead_words(posts, []).collect()} == dict.fromkeys(range(6), [])
