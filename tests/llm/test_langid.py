import numpy as np

from feedwise.llm import langid
from tests.conftest import data_dir


def test_held_out_accuracy_and_calibration(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").withColumn("f", langid.fold(langid.F.col("doc_id"), 4))
    model = langid.train(docs.where("f != 2"), per_language=60)
    rows = langid.identify(docs.where("f = 2"), model).collect()
    right = np.array([r.lang == r.lang_pred for r in rows])
    assert right.mean() > 0.97
    assert abs(np.mean([r.score for r in rows]) - right.mean()) < 0.1
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_tables(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "12 !!"), (4, "the cat"), (4, "the cat"), (5, "ab " * 200_000)])
    model = langid.train(docs)
    assert model.languages == ["en"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in langid.identify(docs.withColumn("score", langid.F.lit("x")), model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4] == got[5] == ("en", 1.0)
    nothing = langid.train(documents([]))
    assert {r.lang_pred for r in langid.identify(docs, nothing).collect()} == {"und"}
    assert langid.identify(documents([]), model).count() == 0


def test_long_texts_are_counted_across_pieces(monkeypatch):
    text = "some words to count, again and again " * 50
    whole = langid.ngram_counts(text)
    monkeypatch.setattr(langid, "PIECE_CHARS", 97)
    assert np.array_equal(langid.ngram_counts(text), whole)
