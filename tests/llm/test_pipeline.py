"""The corpus pipeline, stage by stage."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, seen = documents.columns, []
    for name, stage in corpus_pipeline.STAGES:
        documents = stage(spark, documents, sf0001).cache()
        seen.append(documents.count())
        assert documents.columns == columns or name == "packing"
    assert seen[0] >= seen[1] >= seen[2] > 0.8 * seen[0]
    assert documents.agg({"length": "max"}).first()[0] == 2048


def test_stages_keep_other_columns_and_take_each_document_once(spark, sf0001):
    """Repeated rows, and columns that have the names of the operators' own results."""
    names = ["copies", "score", "lang_pred", "ambiguous", "n_removed", "lines", "component", "kept", "size"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    expected = documents.count()
    documents = documents.union(documents.where("doc_id % 3 = 0"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = documents.columns
        documents = stage(spark, documents, sf0001).cache()
        assert documents.columns == columns
        assert documents.where(" or ".join(f"{n} is null or {n} <> concat('{n}', doc_id)" for n in names)).isEmpty(), name
        if name != "source mixing":
            assert documents.select("doc_id").distinct().count() == documents.count() > 0.8 * expected
