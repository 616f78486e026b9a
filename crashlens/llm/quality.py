"""Text quality by co-training a text classifier and a metadata classifier.

One classifier sees a document's words and signs, the other only where it
comes from: source, language and length.  Over several rounds each labels the
unlabelled documents it is surest of for the other to learn from; such a label
counts as much as it proved better than a guess on labelled documents.  A last
regression weighs both on labelled documents that neither has learned from.

About ``max_rows`` labelled documents are used at most.  All others are judged
in every round and may teach; every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import stored

MAX_ROWS = 10_000
ROUNDS = 3
#: The part of the unlabelled documents that a view labels for the other in the
#: first round; each later round adds as much.
TAUGHT_SHARE = 0.1
#: What all labels that one view learns from the other weigh, next to the given ones.
TAUGHT_WEIGHT = 0.03
VIEWS = ("text", "metadata")
#: What the metadata view sees of a document.
PLACE = ("source", "lang", "length_class")


@dataclass(frozen=True)
class QualityModel:
    features: PipelineModel
    #: Empty if there were too few labels to learn from.
    views: dict[str, LogisticRegressionModel]
    combined: PipelineModel | None
    #: For each round, how many documents each view labelled (bad, good) for the other.
    taught: list[dict[str, tuple[int, int]]]
    #: The part of good documents among the labelled ones.
    prior: float


def _prepared(docs: DataFrame) -> DataFrame:
    """doc_id and the columns that features are made of; nulls become values of their own."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", text.alias("text"),
        F.coalesce("source", F.lit("none")).alias("source"), F.coalesce("lang", F.lit("none")).alias("lang"),
        F.floor(F.log2(F.char_length(text) + 1)).cast("int").cast("string").alias("length_class"),
    )


def _featurizer() -> PipelineModel:
    """Counts words first; the last two steps make each view's features."""
    return PipelineModel(stages=[
        # Runs of letters, of digits and of signs.
        RegexTokenizer(inputCol="text", outputCol="words", gaps=False, toLowercase=False,
                       pattern=r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 15),
        Normalizer(inputCol="counts", outputCol="text_features"),
        FeatureHasher(inputCols=list(PLACE), outputCol="metadata_features", numFeatures=1 << 12),
    ])


def _view(name: str) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=f"{name}_features", labelCol="label", predictionCol=f"{name}_label",
        rawPredictionCol=f"{name}_raw", probabilityCol=f"{name}_probability", regParam=0.01, maxIter=12, weightCol="weight",
    )


def _chance(salt: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000


def _good(name: str) -> Column:
    return vector_to_array(f"{name}_probability")[1]


def _surest(judged: DataFrame, known: DataFrame, share: float, prior: float) -> DataFrame:
    """The part ``share`` of ``judged`` (good and other columns) that is most
    clearly good or bad, with a ``label`` and its ``weight``.

    Both classes occur as often as among the labels, where ``prior`` is the
    part of good ones, so a view that never comes near 0 or 1 still teaches
    both.  Documents as sure as the last one chosen are taken too, but none on
    the wrong side of the mean: a view that sees no difference teaches nothing.
    A label weighs from 0, right no more often than a guess, to 1, always
    right, by the same choice among ``known`` (good, label).
    """
    limits = judged.approxQuantile("good", [share * (1 - prior), 1 - share * prior], 1e-4)
    if not limits:
        return judged.withColumns({"label": F.lit(0.0), "weight": F.lit(0.0)}).limit(0)
    mean = judged.agg(F.avg("good")).first()[0]
    bad = (F.col("good") <= limits[0]) & (F.col("good") < mean - 1e-9)
    good = (F.col("good") >= limits[1]) & (F.col("good") > mean + 1e-9)
    found = known.agg(*[
        F.struct(F.count_if(side).alias("chosen"), F.count_if(side & (F.col("label") == label)).alias("right"))
        for label, side in ((0, bad), (1, good))
    ]).first()
    weights = []
    for (chosen, right), guess in zip(found, (1 - prior, prior)):
        # One more document, right as often as a guess, steadies small numbers.
        rate = (right + guess) / (chosen + 1)
        weights.append(max(0.0, (rate - guess) / max(1 - guess, 1e-9)))
    return judged.where(bad | good).withColumns({
        "label": good.cast("double"), "weight": F.when(good, weights[1]).otherwise(weights[0]),
    })


def _class_sizes(taught: DataFrame) -> tuple[int, int]:
    sizes = {row["label"]: row["count"] for row in taught.groupBy("label").count().collect()}
    return sizes.get(0.0, 0), sizes.get(1.0, 0)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, rounds: int = ROUNDS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1; nulls are left out) over
    ``docs`` (doc_id, text, source, lang).

    Without labelled documents of both classes nothing can be learned: such a
    model gives every document the part of good ones among the labels, or 0.5.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label")
    )
    known = labels.where(_chance("labelled") < max_rows / max(labels.count(), max_rows))
    features = _featurizer()
    count_words, make_features = PipelineModel(features.stages[:-2]), PipelineModel(features.stages[-2:])
    counted = count_words.transform(_prepared(docs).join(F.broadcast(known), "doc_id", "left"))
    counted = stored(counted.select("doc_id", "label", *PLACE, "counts"), "quality-words")
    pool = make_features.transform(counted.where("label IS NULL").drop("label"))
    # The labelled documents are few and read in every step of every fit, so few tasks hold them.
    labelled = stored(counted.where("label IS NOT NULL"), "quality-labelled").coalesce(4)
    labelled = make_features.transform(labelled).withColumn("weight", F.lit(1.0)).cache()
    learned, held_back = labelled.where(_chance("weigh") >= 0.25), labelled.where(_chance("weigh") < 0.25)

    known_size, prior, least, most = learned.agg(F.count("*"), F.avg("label"), F.min("label"), F.max("label")).first()
    if least == most or held_back.isEmpty():
        share = labelled.agg(F.avg("label")).first()[0]
        labelled.unpersist()
        return QualityModel(features, {}, None, [], 0.5 if share is None else share)
    lesson = lambda name, rows: rows.select(f"{name}_features", "label", "weight")
    lessons, taught = {name: lesson(name, learned) for name in VIEWS}, []
    for turn in range(rounds):
        views = {name: _view(name).fit(lessons[name]) for name in VIEWS}
        if turn < rounds - 1:
            taught.append({})
            for name, other in (VIEWS, VIEWS[::-1]):
                judged, known = (
                    views[name].transform(part).withColumn("good", _good(name)) for part in (pool, held_back.drop("weight"))
                )
                if name == "text":
                    judged = stored(judged.select(*PLACE, "good"), "quality-judged")
                sure = _surest(judged, known, TAUGHT_SHARE * (turn + 1), prior)
                taught[turn][name] = _class_sizes(sure)
                # However many they are, taught labels together weigh no more than this part of the given ones.
                each = F.col("weight") * min(1.0, TAUGHT_WEIGHT * known_size / max(sum(taught[turn][name]), 1))
                if other == "metadata":
                    # Documents that look the same to the view enter its fit as one row.
                    alike = sure.groupBy(*PLACE, "label").agg(F.sum(each).alias("weight"))
                    sure = make_features.stages[-1].transform(alike)
                else:
                    sure = sure.withColumn("weight", each)
                lessons[other] = lesson(other, learned).unionByName(lesson(other, sure))
    weigh = Pipeline(stages=[
        VectorAssembler(inputCols=[f"{name}_logit" for name in VIEWS], outputCol="logits"),
        LogisticRegression(featuresCol="logits", labelCol="label", regParam=1e-3),
    ])
    combined = weigh.fit(_logits(views, held_back))
    labelled.unpersist()
    return QualityModel(features, views, combined, taught, prior)


def _logits(views: dict[str, LogisticRegressionModel], docs: DataFrame) -> DataFrame:
    for name in VIEWS:
        docs = views[name].transform(docs)
    return docs.withColumns({
        f"{name}_logit": F.greatest(F.least(vector_to_array(f"{name}_raw")[1], F.lit(6.0)), F.lit(-6.0)) for name in VIEWS
    })


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, text_score, metadata_score) for every row of ``docs``:
    how likely it is of good quality, by both views together and by each."""
    if model.combined is None:
        names = ("score", *(f"{name}_score" for name in VIEWS))
        return docs.select("doc_id", *[F.lit(float(model.prior)).alias(name) for name in names])
    judged = model.combined.transform(_logits(model.views, model.features.transform(_prepared(docs))))
    return judged.select(
        "doc_id", vector_to_array("probability")[1].alias("score"), *[_good(name).alias(f"{name}_score") for name in VIEWS]
    )
