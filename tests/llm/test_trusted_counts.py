"""The target of the likelihood ratios is counted on every trusted document."""

from math import isclose, log

import pytest
from pyspark.sql import functions as F

from floodsense.llm.quality_rules import BUCKETS, SMOOTHING, likelihood_ratios, perhaps_trusted


def test_every_trusted_document_counts(spark):
    word = F.when(F.col("id") % 3 == 0, "beta").otherwise("alpha")
    docs = spark.range(45_000).select(F.col("id").alias("doc_id"), word.alias("text"))
    ratios = likelihood_ratios(docs, docs.where("doc_id % 3 != 0"))
    bucket = {w: spark.range(1).select(F.hash(F.lit(w))).first()[0] & (BUCKETS - 1) for w in ("alpha", "beta")}
    share = 30_000 / 45_000
    assert isclose(ratios[bucket["alpha"]], log((30_000 + SMOOTHING) / (share * 30_000 + SMOOTHING)))
    assert isclose(ratios[bucket["beta"]], log(SMOOTHING / (share * 15_000 + SMOOTHING)))


@pytest.mark.parametrize("id_type", ["long", "int", "double"])
def test_only_documents_that_may_be_trusted_travel_to_the_ids(spark, id_type):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    ids = spark.range(0, 20_000, 7).select(F.col("id").cast(id_type).alias("_id"))
    left = perhaps_trusted(docs, ids)
    assert "Exchange hashpartitioning(doc_id" not in left._jdf.queryExecution().executedPlan().toString()
    found = [r.doc_id for r in left.collect()]
    trusted = set(range(0, 20_000, 7))
    assert len(found) == len(set(found)) and trusted <= set(found)
    assert len(found) < len(trusted) + 20


def test_repeated_and_missing_ids_count_as_they_stand(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (1, "alpha"), (None, "alpha"), (2, None), (3, "beta")], "doc_id long, text string")
    ratios = likelihood_ratios(docs, spark.createDataFrame([(1,), (1,), (None,), (2,)], "doc_id long"))
    bucket = {w: spark.range(1).select(F.hash(F.lit(w))).first()[0] & (BUCKETS - 1) for w in ("alpha", "beta")}
    share = 3 / 5
    assert isclose(ratios[bucket["alpha"]], log((2 + SMOOTHING) / (share * 3 + SMOOTHING)))
    assert isclose(ratios[bucket["beta"]], log((1 + SMOOTHING) / (share * 2 + SMOOTHING)))
