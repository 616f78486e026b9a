"""Connected components of links between 64-bit numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, label): every node of ``links`` (a, b) with the smallest node
    that its links reach, itself included.

    In each round a node takes the smallest label around it and then its
    label's label, so labels cross a chain in about as many rounds as its
    length has binary digits.  Minimums are combined before they are
    shuffled, and each round is written out, which cuts the lineage.
    """
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        further = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        moved = stored(
            nearer.join(further, nearer["label"] == further["via"]).select("node", "old", F.least("label", "far").alias("label")),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
