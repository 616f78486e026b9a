"""Quality scores on documents made up here, most of them without a label."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.llm import quality


def docs_are_good():
    return F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(100)) < 70


@pytest.fixture(scope="module")
def made(spark):
    """Documents whose words tell their quality and whose source only hints at
    it; one in four has a label."""
    chance = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(100))
    docs = spark.range(1200).withColumnRenamed("id", "doc_id").withColumn("quality", docs_are_good().cast("int"))
    docs = docs.select(
        "doc_id", "quality",
        F.concat(F.when(F.col("quality") == 1, "a calm report ").otherwise("win cash now "), chance("word").cast("string")).alias("text"),
        F.when(chance("source") < 40 + 20 * F.col("quality"), "press").otherwise("forum").alias("source"), F.lit("en").alias("lang"),
    )
    return docs.drop("quality"), docs.where("doc_id % 4 = 0").select("doc_id", "quality")


def test_both_views_teach_both_classes_in_every_round(made):
    model = quality.train(*made)
    assert len(model.taught) == quality.ROUNDS - 1
    assert all(min(sizes) > 0 for taught in model.taught for sizes in taught.values())


def test_scores_tell_good_from_bad(made):
    docs, labels = made
    scores = quality.score(docs, quality.train(docs, labels)).withColumn("good", docs_are_good())
    assert scores.count() == docs.count()
    right = scores.where("doc_id % 4 > 0").agg(F.avg(((F.col("score") >= 0.5) == F.col("good")).cast("int"))).first()[0]
    assert right > 0.95


def test_too_few_labels_leave_every_document_with_their_share(made):
    docs, labels = made
    odd = docs.limit(3).unionByName(docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes]))
    for known, share in ((labels.limit(0), 0.5), (labels.where("quality = 1"), 1.0)):
        found = quality.score(odd, quality.train(docs, known)).collect()
        assert len(found) == 4 and {row["score"] for row in found} == {share}
    empty = docs.limit(0)
    assert quality.score(empty, quality.train(empty, labels.limit(0))).count() == 0


def test_unlabelled_documents_teach_however_few_labels_are_used(made):
    docs, labels = made
    model = quality.train(docs, labels, max_rows=150, rounds=2)
    # A tenth of more than 1,000 documents without a label in use, not of 150.
    assert all(sum(sizes) >= 90 for sizes in model.taught[0].values())
