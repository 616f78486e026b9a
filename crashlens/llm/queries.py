"""One query per operator over the tables in a folder, each returning a small
digest per document, conversation or vector of what the operator made."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm import article, centroids, chat, hnsw, lines, mixing, orderhash, packing, quality, runs, sharding, simhash, toxicity
from crashlens.llm.tables import stored
from crashlens.session import new_work_dir
from crashlens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 8
MIX_SHARE, MAX_EPOCHS, WEIGHTS = 1.5, 2.0, [5.0, 2.0, 1.0]
NEIGHBOURS = 20
CENTROIDS, ROUNDS, DIMENSIONS, GRID = 16, 3, 64, 64.0


def held_out() -> Column:
    """Whether a document's label serves only to measure, never to learn."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def tokenizer_definition() -> str:
    """The byte-level tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _judged(scores: DataFrame) -> DataFrame:
    return scores.withColumns({"held_out": held_out(), "predicted": (F.col("score") >= 0.5).cast("int")})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _judged(quality.score(docs, quality.train(docs, labels.where(~held_out()))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return _judged(toxicity.score(docs, toxicity.train(docs, labels.where(~held_out()))))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(packing.cut_pieces(docs, tokenizer_definition(), SEQUENCE_TOKENS, END_ID), SEQUENCE_TOKENS)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to eight shuffled shards and lists where each one
    stands, and where it would be with a ninth shard."""
    shards = sharding.write_shards(read_table(spark, folder, "documents"), new_work_dir(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    written = shards.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"), "bucket", "place",
        sharding.shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = shards.groupBy("shard", "bucket").count()
    buckets = buckets.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return written.join(buckets, "bucket").withColumn("slot", F.col("earlier") + F.col("place")).drop(
        "bucket", "place", "earlier"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document that chains of near copies reach."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the rest, for every document."""
    docs = read_table(spark, folder, "documents")
    shortened = lines.without_repeated_lines(docs, lines.keep_bitmaps(docs))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return shortened.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def mixed_items(docs: DataFrame, *carried: str) -> DataFrame:
    """Documents as items of a mix whose sources weigh 5, 2 and 1 in turn, with
    their columns ``carried``."""
    items = docs.select("source", mixing.words_in("text").alias("size"), F.col("doc_id").alias("key"), *carried)
    return mixing.mix(items, mixing.repeating_weights(docs, WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixed_items(read_table(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` (conv_id, turn, role, text) and digests what reads back from the result."""
    part = F.struct(
        F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("amount")
    )
    formatted = chat.format_conversations(turns.select("conv_id", "turn", "role", F.array(part).alias("parts")))
    return formatted.mapInArrow(chat.digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner product."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return hnsw.nearest(vectors, vectors.where("id % 20 = 0"), NEIGHBOURS)


def fingerprint_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints ``docs`` (series, place, doc_id, text, edited and any other
    columns) before and after the edit, and compares each text with its edited
    form and with the next text of its series.  Rows without an edited text
    only serve as the next one."""
    found = orderhash.fingerprint(docs.withColumn("_last", F.isnull("edited")), {
        "text": "fingerprint", "edited": "edited_fingerprint",
    })
    # A series is a bounded range of documents, so no window grows with the table.
    following = F.lead("fingerprint").over(Window.partitionBy("series").orderBy("place"))
    return found.withColumn("_next", following).where("NOT _last").withColumns({
        "near_edited": orderhash.likeness("fingerprint", "edited_fingerprint"),
        "near_next": orderhash.likeness("fingerprint", "_next"),
    }).drop("series", "place", "_next", "_last")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Counts and digests of the word runs of every text, and the run that repeats most often."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    more_often = lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best)
    most = F.reduce("runs", F.get("runs", F.lit(0)), more_often)
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, how far it is from the centroid, and how far all are."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    grids = centroids.grid_vectors(vectors, DIMENSIONS, GRID)
    by_chance = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")).cast("binary"), 256)
    found, last = centroids.cluster(grids, centroids.first_centroids(grids, CENTROIDS, by_chance), ROUNDS)
    found = stored(found, "clusters")
    digests = [(n, sha256(",".join(map(str, centroid)).encode()).hexdigest()) for n, centroid in enumerate(last.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per cluster, of which there are no more than centroids.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy())
    )
    return found.join(F.broadcast(sums.join(named, "cluster")), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return article.extract_articles(pages, article.train()).withColumn("n_chars", F.char_length("text").cast("long"))
