"""Cleaning, deduplicating, mixing and packing a corpus for training.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables, and returns what it keeps.  ``run`` applies them in
order and writes each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import lines, mixing, packing, queries, simhash, toxicity
from crashlens.llm.tables import stored
from crashlens.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, since ids can
    be null or repeated.  Written once, so that the numbers stay."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.held_out())
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    shortened = lines.without_repeated_lines(docs, lines.keep_bitmaps(docs))
    return shortened.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """From each group of near copies one row: that with the smallest id, or
    one without an id if none has any."""
    rows = _numbered(docs)
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    found = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text"))
    kept = found.where("doc_id._row = component_id._row").select("doc_id._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for.  Rows
    that share an id are documents of their own."""
    rows = _numbered(docs)
    # Rows without an id are drawn by their number, so they don't all fall on one place.
    drawn = rows.withColumn("doc_id", F.coalesce("doc_id", -1 - F.col("_row")))
    mixed = queries.mixed_items(drawn, "_row").select(F.col("_row").alias("key"), "copies")
    return mixing.repeated(rows, mixed, "_row").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    pieces = packing.cut_pieces(docs, queries.tokenizer_definition(), queries.SEQUENCE_TOKENS, queries.END_ID)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
