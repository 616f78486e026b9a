"""Toxicity scores from two Kneser-Ney language models.

One word-pair model is counted over labelled toxic texts and one over labelled
ordinary texts.  A text is scored by how much better the toxic model explains
it per word, over the whole text and in its most telling passage, so a short
insult in a long text still counts.

Each class model discounts what it has seen and passes the freed probability
on: word pairs to the pair counts of both classes together, these to the
class's continuation counts (after how many different words a word appears),
and these to the number of texts in the whole corpus that hold the word.  A
rare expression that one class shows by chance therefore says little.

Labels come from a bounded sample of about ``max_labelled`` texts; its word
tables are what executors receive.  The shared counts cover every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import slices, stored
from crashlens.llm.words import mixed, word_hashes

MAX_LABELLED = 40_000
PASSAGE_WORDS = 2
#: What is taken off each count and left to the shared counts: an expression
#: must occur more often than this to speak for a class.
DISCOUNT = 3
START = np.uint64(0x5BD1E995)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word and pair hashes with, per class (ordinary, toxic), the
    probabilities and backoff weights that belong to them."""

    words: np.ndarray
    word_probability: np.ndarray
    backoff: np.ndarray
    unseen: np.ndarray
    pairs: np.ndarray
    pair_probability: np.ndarray
    weights: np.ndarray


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) ^ right)


def _contexts(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The word before each word; a fixed mark at the start of each text."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    firsts = np.cumsum(counts) - counts
    before[firsts[counts > 0]] = START
    return before


def _sampled(labels: DataFrame, max_labelled: int) -> DataFrame:
    """About ``max_labelled`` labelled ids at most, chosen by hash: one label
    per id (the higher), and whether it serves to calibrate.  The others are
    counted, as many ordinary texts as toxic ones, so that both class models
    rest on equal evidence and back off equally often."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("_toxic")
    )
    sizes = {row["_toxic"]: row["count"] for row in known.groupBy("_toxic").count().collect()}
    chance = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    share = max_labelled / max(sum(sizes.values()), max_labelled)
    fewer = min(sizes.values(), default=0)
    even = F.when(F.col("_toxic"), fewer / sizes.get(True, 1)).otherwise(fewer / sizes.get(False, 1))
    return (
        known.where(chance("sample") < share)
        .withColumn("_calibrates", chance("calibrate") < 0.3)
        .where(F.col("_calibrates") | (chance("even") < even))
    )


def _class_pairs(labelled: DataFrame) -> DataFrame:
    """(v, w, n0, n1, first0, first1): after how many different words the pair
    (v, w) occurs in ordinary and in toxic texts, and whether it is where some
    text of the class uses w first.

    A text counts each pair once, at its first place, so neither a long text
    nor copied passages make an expression look common.
    """

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, counts = word_hashes(batch["text"])
            text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
            before = _contexts(words, counts)
            once = np.unique(_pair_hash(text, _pair_hash(before, words)), return_index=True)[1]
            first = np.zeros(len(words), bool)
            first[np.unique(_pair_hash(text, words), return_index=True)[1]] = True
            table = pa.table({
                "u": _contexts(before, counts).view(np.int64), "v": before.view(np.int64), "w": words.view(np.int64),
                "toxic": np.repeat(batch["_toxic"].to_numpy(zero_copy_only=False), counts), "first": first,
            })
            yield from table.take(pa.array(once)).to_batches()

    schema = "u long, v long, w long, toxic boolean, first boolean"
    found = labelled.select("text", "_toxic").mapInArrow(triples, schema)
    found = found.groupBy("u", "v", "w", "toxic").agg(F.max("first").alias("first"))
    classes = [(c, F.col("toxic") == bool(c)) for c in (0, 1)]
    return found.groupBy("v", "w").agg(
        *[F.count_if(of).alias(f"n{c}") for c, of in classes],
        *[F.max(of & F.col("first")).cast("long").alias(f"first{c}") for c, of in classes],
    )


def _texts_with(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """For each of ``words`` (sorted), the number of texts that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in slices(batches, "text"):
            hashes, counts = word_hashes(batch["text"])
            place, hit = _look_up(known, hashes)
            row = np.repeat(np.arange(len(counts)), counts)[hit]
            distinct = np.unique(row * len(known) + place[hit])
            total += np.bincount(distinct % max(len(known), 1), minlength=len(known))
        held = np.flatnonzero(total)
        yield pa.record_batch({"place": held, "n": total[held]})

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    texts = np.zeros(len(words))
    texts[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return texts


def _look_up(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return place, known[place] == hashes


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) over ``docs`` (doc_id, text).

    Null labels and ids are left out.  Without any labelled text of a class
    the model knows nothing of it and scores stay near the labels' mean.
    """
    spark = docs.sparkSession
    labelled = docs.select("doc_id", "text").join(F.broadcast(_sampled(labels, max_labelled)), "doc_id")
    labelled = stored(labelled, "labelled-texts")
    pairs = stored(_class_pairs(labelled.where("NOT _calibrates")), "class-pairs")
    freed = [F.sum(F.least(f"n{c}", F.lit(DISCOUNT))).alias(f"freed{c}") for c in (0, 1)]
    freed.append(F.sum(F.least(F.col("n0") + F.col("n1"), F.lit(DISCOUNT))).alias("freed"))
    totals = [F.sum(f"n{c}").alias(f"total{c}") for c in (0, 1)]
    after = pairs.groupBy(F.col("v").alias("word")).agg(*freed, *totals)
    before = pairs.groupBy(F.col("w").alias("word")).agg(*[F.sum(f"first{c}").alias(f"contexts{c}") for c in (0, 1)])
    table = before.join(after, "word", "full").na.fill(0).toPandas()
    table["word"] = table["word"].to_numpy(np.int64).view(np.uint64)
    table = table.sort_values("word")
    words = table["word"].to_numpy(np.uint64)

    shared = _texts_with(docs, words) + 1
    shared /= shared.sum() + len(words) + 1
    probability, backoff, unseen = np.zeros((2, len(words))), np.ones((2, len(words))), np.ones(2)
    for c in (0, 1):
        contexts = table[f"contexts{c}"].to_numpy(float)
        if contexts.sum():
            unseen[c] = np.minimum(contexts, DISCOUNT).sum() / contexts.sum()
        probability[c] = np.maximum(contexts - DISCOUNT, 0) / max(contexts.sum(), 1) + unseen[c] * shared
        total = table[f"total{c}"].to_numpy(float)
        followed = total > 0
        backoff[c][followed] = table[f"freed{c}"].to_numpy(float)[followed] / total[followed]

    common = pairs.where(f"n0 + n1 > {DISCOUNT}").toPandas()
    v = common["v"].to_numpy(np.int64).view(np.uint64)
    pair = _pair_hash(v, common["w"].to_numpy(np.int64).view(np.uint64))
    order, place = np.argsort(pair), _look_up(words, v)[0]
    both = np.maximum((table["total0"] + table["total1"]).to_numpy(float), 1)
    pooled = (common["n0"] + common["n1"] - DISCOUNT).to_numpy(float) / both[place]
    direct = np.array([
        np.maximum(common[f"n{c}"].to_numpy(float) - DISCOUNT, 0)
        / np.maximum(table[f"total{c}"].to_numpy(float)[place], 1)
        + backoff[c][place] * pooled
        for c in (0, 1)
    ]).reshape(2, len(pair))
    seen = (table["total0"] + table["total1"]).to_numpy(float) > 0
    backoff[:, seen] *= (table["freed"].to_numpy(float) / both)[seen]
    model = ToxicityModel(
        words, probability.astype(np.float32), backoff.astype(np.float32), unseen.astype(np.float32),
        pair[order], direct[:, order].astype(np.float32), np.zeros(3),
    )
    return _calibrated(model, labelled.where("_calibrates"), spark)


def evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Per text: the mean difference of the two models' log-likelihoods per
    word, and the highest mean over ``PASSAGE_WORDS`` words in a row.  Texts
    without words get zeros."""
    words, counts = word_hashes(texts)
    before = _contexts(words, counts)
    place, known = _look_up(model.words, words)
    context, in_context = _look_up(model.words, before)
    pair, repeated = _look_up(model.pairs, _pair_hash(before, words))
    logs = []
    for c in (0, 1):
        low = np.full(len(words), model.unseen[c] * np.float32(1e-7))
        low[known] = model.word_probability[c][place[known]]
        low[in_context] *= model.backoff[c][context[in_context]]
        low[repeated] += model.pair_probability[c][pair[repeated]]
        logs.append(np.log(low))
    gain = logs[1] - logs[0]
    summed = np.concatenate([[0.0], np.cumsum(gain, dtype=np.float64)])
    ends = np.cumsum(counts)
    begins = ends - counts
    mean = (summed[ends] - summed[begins]) / np.maximum(counts, 1)
    last = np.repeat(ends, counts)
    until = np.minimum(np.arange(len(words)) + PASSAGE_WORDS, last)
    passage = (summed[until] - summed[:-1]) / PASSAGE_WORDS
    most = np.zeros(len(counts))
    filled = counts > 0
    if filled.any():
        most[filled] = np.maximum.reduceat(passage, begins[filled])
    return np.column_stack([mean, most])


def _calibrated(model: ToxicityModel, labelled: DataFrame, spark) -> ToxicityModel:
    """Turn evidence into a probability by logistic regression over labelled
    texts that the class models have not seen (a bounded sample)."""
    shared = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            mean, most = evidence(shared.value, batch["text"]).T
            yield pa.record_batch({"mean": mean, "most": most, "toxic": pc.cast(batch["_toxic"], pa.int8())})

    rows = labelled.select("text", "_toxic").mapInArrow(measure, "mean double, most double, toxic byte").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows["mean"], rows["most"]])
    y = (rows["toxic"].to_numpy()).astype(float)
    weights, prior = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + prior @ weights
        weights = weights - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + prior, slope)
        weights = np.clip(weights, -50, 50)
    return ToxicityModel(**{**model.__dict__, "weights": weights})


def probabilities(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """How likely each text is toxic, from 0 to 1."""
    found = evidence(model, texts)
    return 1 / (1 + np.exp(-np.clip(model.weights[0] + found @ model.weights[1:], -30, 30)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; null and empty texts are
    scored like texts that speak for neither class.  Repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": probabilities(shared.value, batch["text"])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(probabilities(shared.value, batch["text"]) < threshold))

    return docs.mapInArrow(clean, docs.schema)
