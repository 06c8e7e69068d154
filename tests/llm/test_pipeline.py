import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_clean_documents_and_their_columns(spark):
    folder = data_dir("odd")
    source = spark.read.parquet(folder + "/documents.parquet").cache()
    docs, kept = source, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == source.dtypes
        kept[name] = docs.count()
    assert kept["language"] > 0.95 * source.where("text is not null").count()
    assert kept["near_duplicates"] < kept["language"] and kept["secrets"] == kept["benchmark"]
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.where("size(ids) = length and length > 0").count() == packed.count()


def test_empty_documents_pass_through(spark, documents):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir("sf0.001"))
        assert docs.count() == 0
