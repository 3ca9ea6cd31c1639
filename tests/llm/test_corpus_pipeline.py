"""The chain of corpus stages, on rows made up for these tests."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from spells.sources.storage import fresh_dir


@pytest.fixture(scope="module")
def documents(spark, data_root):
    """Generated documents with copies of one, a text in an unknown language and odd rows."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    good = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").filter("quality = 1").select("doc_id")
    prose = docs.join(good, "doc_id").filter("lang = 'en' and length(text) > 1500").orderBy("doc_id").first()["text"]
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 12
    made = [(-1, prose + " Once more.", "en"), (-2, prose + " Once more.", "en"), (-3, polish, None), (-4, None, "en"), (-5, "", None), (None, prose, None)]
    return docs.unionByName(spark.createDataFrame(made, docs.schema)).withColumn("length", F.lit(1))


def test_each_stage_decides_on_what_the_one_before_kept(spark, documents):
    kept, docs = {}, documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.dtypes == documents.dtypes
        kept[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
    good, known, single = kept.values()
    assert good >= known >= single and len(single) > 500
    assert {-1, -2} <= good and not {-4, -5} & good
    assert {-1, -2} <= known and -3 not in known
    assert len({-1, -2} & single) == 1


def test_the_chain_packs_every_kept_document(spark, documents):
    folder = fresh_dir(spark, "corpus")
    documents.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("found"), F.max("doc_tokens").alias("tokens"))
    assert whole.count() > 500 and whole.filter("found <> tokens").isEmpty()
    documents.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").isEmpty()
