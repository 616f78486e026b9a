"""The document operators against brute force on small rows made up here,
with nulls, empty and repeated texts, and columns named like the results."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from crashlens.llm import hnsw, lines, mixing, orderhash, sharding, simhash, toxicity
from crashlens.llm.components import smallest_reachable
from crashlens.llm.words import word_hashes

SHARED = "This line stands in many documents and is long enough to count."
DOCS = "doc_id long, text string, source string, place string, open int"


def made_docs(spark):
    """Made-up texts: a shared line in changing case, near copies, and odd rows."""
    rows = [(n, f"own words of text {n}\n  {SHARED.upper() if n % 2 else SHARED}\t\nend {n}", f"s{n % 3}") for n in range(7)]
    body = " ".join(f"word{n}" for n in range(400))
    rows += [(10, body, "s0"), (11, body.replace("word200", "changed"), "s1"), (12, body, "s2")]
    rows += [(20, None, None), (21, "", "s0"), (22, "\n\n", "s1"), (23, "!?", None), (24, "x" * 5000, "s2"), (24, "x" * 5000, "s2")]
    return spark.createDataFrame([(*row, "kept", 1) for row in rows], DOCS)


def test_words_split_at_signs_and_ignore_ascii_case():
    hashes, counts = word_hashes(pa.array(["One two, ONE", None, "", "été\nété", "a" * 70]))
    assert counts.tolist() == [3, 0, 0, 2, 3]
    assert hashes[0] == hashes[2] != hashes[1] and hashes[3] == hashes[4]


@pytest.mark.parametrize("letters", ["".join(map(chr, range(0x4E00, 0x5200))) + "、。", "abcdefghijklmnopqrstuvwxyz0123456789"])
def test_an_edit_in_text_without_spaces_changes_only_words_near_it(letters):
    """The texts are random characters, made up for the test."""
    text = "".join(np.random.default_rng(1).choice(list(letters), 2000))
    edited = text[:5] + letters[7] + text[5:]
    (one, two), (n, _) = (lambda h, c: (np.split(h, [c[0]]), c))(*word_hashes(pa.array([text, edited])))
    assert n > 60 and len(np.setdiff1d(one, two)) <= 4
    found = orderhash.signatures(pa.array([text, edited]))
    assert np.mean([found[0][i : i + 4] == found[1][i : i + 4] for i in range(0, len(found[0]), 4)]) > 0.7


def test_shared_lines_stay_only_in_the_last_document(spark):
    docs = made_docs(spark)
    found = lines.without_repeated_lines(docs, lines.keep_bitmaps(docs))
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    result = {row["doc_id"]: row for row in found.collect()}
    assert found.count() == docs.count()
    assert [result[n]["n_dropped"] for n in range(7)] == [1] * 6 + [0]
    assert result[3]["text"] == "own words of text 3\nend 3" and result[6]["text"].count("\n") == 2
    assert result[20]["text"] is None and result[20]["n_lines"] == 1 and result[22]["n_lines"] == 3
    assert lines.keep_bitmaps(docs.limit(0)).count() == 0


def test_a_line_in_four_documents_stays(spark):
    docs = made_docs(spark).where("doc_id < 4")
    assert lines.keep_bitmaps(docs).count() == 0


@pytest.mark.parametrize("rows_at_once", [1, 2, 7, 1000])
def test_repeated_lines_are_found_however_the_sorted_rows_are_cut(rows_at_once):
    """Made-up occurrences of a few lines, with repeated documents, cut into partitions and batches."""
    chance = np.random.default_rng(7)
    rows = sorted({(int(line), 0, -int(doc), 0) for line, doc in zip(chance.integers(0, 12, 90) ** 2 // 12, chance.integers(0, 60, 90))})
    rows = sorted(rows + rows[::9])
    owners = {}
    for line, _, doc, _ in rows:
        owners.setdefault(line, set()).add(-doc)
    want = {(line, doc) for line, docs in owners.items() if len(docs) >= 5 for doc in docs - {max(docs)}}
    table = lambda part: pa.table({
        "h1": [r[0] for r in part], "h2": [r[1] for r in part], "doc_id": [-r[2] for r in part], "text_id": [r[3] for r in part],
    })
    for cut in range(0, len(rows), 5):
        found, opened = set(), {}
        for part in (rows[:cut], rows[cut:]):
            for batch in lines._later_ones(iter(table(part).to_batches(rows_at_once)), 5):
                for row in batch.to_pylist():
                    if row["open"]:
                        opened.setdefault(row["h1"], {})[row["doc_id"]] = row["documents"]
                    else:
                        found.add((row["h1"], row["doc_id"]))
        for line, docs in opened.items():
            if sum(docs.values()) >= 5:
                found |= {(line, doc) for doc in docs if doc != max(docs)}
        assert found == want


def test_simhash_follows_its_definition():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 1)
    assert simhash.fingerprint(b" A b\tc\nd", 3) == expected
    assert simhash.fingerprint(b"", 3) == 0
    assert simhash.fingerprint(b"One", 3) == xxhash.xxh64_intdigest(b"one", 42)


def test_near_copies_share_a_component(spark):
    rows = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(made_docs(spark)).collect()}
    assert {(10, 10), (12, 10), (20, 20), (21, 20), (22, 20), (24, 24)} <= rows
    assert simhash.near_duplicates(made_docs(spark).limit(0)).count() == 0


@pytest.mark.parametrize("pairwise", [1, 3, 512])
@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_byte_index_links_every_close_fingerprint(spark, pairwise, max_bits):
    chance = np.random.default_rng(3)
    values = [int(v) for v in chance.integers(0, 1 << 63, 30)]
    for _ in range(90):
        changed = values[chance.integers(len(values))]
        for bit in chance.integers(0, 64, chance.integers(1, 4)):
            changed ^= 1 << int(bit)
        values.append(changed)
    values = np.unique(np.array(values, np.uint64))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    label = np.arange(len(values))
    while (new := np.where(near, label[None, :], len(values)).min(1)).tolist() != label.tolist():
        label = new
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = {r["node"]: r["label"] for r in smallest_reachable(simhash.close_links(frame, max_bits, pairwise)).collect()}
    groups = {}
    for value, own in zip(values.view(np.int64).tolist(), label.tolist()):
        groups.setdefault(own, set()).add(found.get(value, value))
    assert all(len(labels) == 1 for labels in groups.values())
    assert len({min(labels) for labels in groups.values()}) == len(groups)


def test_components_cross_long_chains(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["label"] for r in smallest_reachable(chain).collect()} == {0}


def test_full_sources_hand_their_share_to_the_others(spark):
    sizes = spark.createDataFrame(
        [("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), (None, 40, None)], "source string, source_size long, weight double"
    )
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes, 140.0, 2.0).collect()}
    assert targets == {"a": 20.0, "b": 80.0, "c": 40.0, None: 0.0}
    assert {r["target"] for r in mixing.source_targets(sizes, 1e6, 2.0).collect()} == {20.0, 200.0, 0.0}


def test_repetitions_reach_their_target_within_an_item(spark):
    items = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, "big").alias("source"), (F.col("id") % 7).alias("size"), F.col("id").alias("key")
    )
    weights = spark.createDataFrame([("big", 3.0), (None, 1.0)], "source string, weight double")
    mix = lambda: mixing.mix(items, weights, 1.2, 2.0, seed=5)
    for row in mix().groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("t")).collect():
        assert abs(row["taken"] - row["t"]) <= 6
    order = lambda df: sorted((r["key"], r["copies"]) for r in df.collect())
    assert order(mix()) == order(mix())


def test_weights_repeat_over_sorted_sources(spark):
    sources = spark.createDataFrame([("b",), ("é",), (None,), ("B",), ("b",)], "source string")
    weights = {r["source"]: r["weight"] for r in mixing.repeating_weights(sources, [5.0, 2.0, 1.0]).collect()}
    assert weights == {"B": 5.0, "b": 2.0, "é": 1.0, None: 5.0}


def test_shards_hold_every_row_once_in_seeded_order(spark, tmp_path):
    docs = made_docs(spark)
    paths = [f"{tmp_path}/{name}" for name in ("one", "two")]
    for path in paths:
        sharding.write_shards(docs, path, 4, seed=1, bucket_bytes=3000)
    one, two = ([tuple(r) for r in spark.read.parquet(p).orderBy("bucket", "place").collect()] for p in paths)
    assert one == two and len(one) == docs.count()
    keys = np.arange(5000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = sharding.jump_shards(keys, 8), sharding.jump_shards(keys, 9)
    assert set(after[before != after]) == {8} and 400 < (before != after).sum() < 700


def test_fingerprints_follow_edits():
    text = " ".join(f"w{n * 7919 % 1000}" for n in range(300))
    half = text[: len(text) // 2] + " ".join(f"v{n}" for n in range(150))
    small = text.replace("w919", "other")
    found = orderhash.signatures(pa.array([text, small, half, half[::-1], text, None, ""]))
    alike = lambda a, b: np.mean([a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)])
    scores = [alike(found[0], other) for other in found[1:5]]
    assert scores[0] > scores[1] > scores[2] and scores[3] == 1 and found[5] == found[6]


def test_insults_raise_toxicity(spark):
    """Made-up insults stand in half of the labelled texts."""
    chance = np.random.default_rng(1)
    words = [f"word{n}" for n in range(300)]
    rows = []
    for n in range(600):
        text = list(chance.choice(words, 40))
        if n % 2:
            text[chance.integers(40)] = ("zounds", "knave")[n // 2 % 2]
        rows.append((n, " ".join(text), n % 2))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    learned = toxicity.train(table.drop("toxic"), table.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, learned).collect()}
    right = [(scores[n] >= 0.5) == bool(n % 2) for n in range(0, 600, 5)]
    assert np.mean(right) > 0.9 and 0 <= scores[900] == scores[901] <= 1
    assert toxicity.without_toxic(table, learned).columns == table.columns


def test_graphs_find_the_nearest_vectors(spark):
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(3000, 16)) * chance.uniform(0.5, 2, (3000, 1))
    vectors[:60] = vectors[0]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors.astype(np.float32))]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found = hnsw.nearest(table, table.where("id % 50 = 0"), 10, shard_rows=1000).collect()
    exact, hits = vectors.astype(np.float32).astype(float), 0
    for query in range(0, 3000, 50):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        own = [r for r in found if r["query_id"] == query]
        assert sorted(r["rank"] for r in own) == list(range(1, 11))
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.lexsort([np.arange(3000), -scores])[:10].tolist()))
    assert hits >= 0.9 * 600
    assert hnsw.nearest(table.limit(0), table.limit(0), 10).count() == 0


@pytest.mark.parametrize("sizes", [range(1, 300), (1040, 2000, 4095)], ids=["small", "several levels"])
def test_graphs_of_any_size_link_all_their_vectors(sizes):
    vectors = np.random.default_rng(4).normal(size=(max(sizes), 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for size in sizes:
        own = vectors[:size]
        asked = own[:20]
        found = hnsw.search(hnsw.build(own), asked, 16)[:, 0]
        hits.append(np.mean(found == (asked @ own.T).argmax(1)))
    assert np.mean(hits) > 0.97


def test_queries_visit_only_shards_near_them(spark):
    """Vectors gather around 40 directions, in 30 shards."""
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(40, 16))[chance.integers(0, 40, 3000)] + 0.2 * chance.normal(size=(3000, 16))
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "id long, vector array<float>")
    queries = table.where("id % 50 = 0")
    longest = float(np.linalg.norm(vectors.astype(float), axis=1).max())
    own, asked, shards = hnsw._in_shards(table, queries, 3000, longest, 100)
    assert own.count() == 3000 and shards >= 30 and asked.count() < 60 * shards / 2
    hits = 0
    found = hnsw.nearest(table, queries, 10, shard_rows=100).collect()
    for query in range(0, 3000, 50):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_shards_of_an_empty_table_and_of_rows_without_an_id(spark, tmp_path):
    docs = made_docs(spark)
    assert sharding.write_shards(docs.limit(0), f"{tmp_path}/none", 4).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    found = sharding.write_shards(unnamed, f"{tmp_path}/unnamed", 4, bucket_bytes=2000)
    assert found.count() == docs.count() and found.select("shard").distinct().count() == 1
    assert found.select("bucket").distinct().count() > 3


def test_bitmaps_are_compressed_and_keep_lines_past_their_end():
    keep = lines._bitmap(np.array([1, 9]))
    assert len(zlib.decompress(keep)) == 2
    assert lines.kept_lines("\n".join("abcdefghijklmnopqrst"), keep) == ("\n".join("acdefghiklmnopqrst"), 20, 2)
