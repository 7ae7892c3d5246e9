"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

import pytest

import corpus_pipeline

PLAIN = " ".join(f"word{k}" for k in range(40))
OTHER = " ".join(f"other{k}" for k in range(40))


@pytest.fixture(params=["stored", "in memory"])
def table(spark, scratch, request):
    def make(rows):
        df = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
        if request.param == "stored":
            df.write.parquet(f"{scratch}/docs")
            df = spark.read.parquet(f"{scratch}/docs")
        return df
    return make


def kept(stage, spark, df):
    out = stage(spark, df, "")
    assert out.columns == df.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_each_row_has_its_own_verdict(spark, table):
    df = table([(None, PLAIN), (None, "too short"), (7, PLAIN), (7, "too short"), (7, PLAIN)])
    assert kept(corpus_pipeline.keep_good, spark, df) == [(7, PLAIN), (7, PLAIN), (None, PLAIN)]


def test_one_row_of_each_group_is_kept(spark, table):
    df = table([(None, PLAIN), (7, PLAIN), (7, PLAIN), (9, PLAIN), (7, OTHER), (None, "a b c"), (None, "a b c"), (None, None)])
    assert kept(corpus_pipeline.keep_one_of_each, spark, df) == [(7, OTHER), (7, PLAIN), (None, "a b c"), (None, None)]
