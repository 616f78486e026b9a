"""Connected components over a bipartite membership table.

Given pairs (member, link) such as (crash id, VIN), two members are connected
when they share a link, directly or through other members.  Every member is
labelled with the smallest member id of its component.

Members are first numbered in their sort order (a distributed sort), so
labels are 64-bit integers whose order is the members' order: minimums over
them run as hash aggregations and the labels that move between rounds stay
small.  The algorithm is then min-label propagation with pointer jumping,
written as DataFrame joins and aggregations:

1. each link takes the smallest label among its members (group by link, min);
2. each member takes the smallest label among its links (group by member, min);
3. each member jumps to its label's label (a join of the labels with
   themselves), which halves the length of label chains.

Minimums are mergeable, so every grouping is combined map-side and a link or
member with a huge number of pairs never gathers its raw pairs in one task.
The pairs are checkpointed once, then split by hot member and by hot link.
The pairs of the few heaviest members and links (a catch-all crash id, a
placeholder VIN) are checkpointed and meet their labels by a bounded
broadcast where they lie, so no task holds a hot key's pairs.  All other
pairs are written twice as tables bucketed by member and by link, so each
round's joins read them bucket by bucket and only the labels are shuffled.  Pointer jumps go through the same hot-key join, since in
a giant component most members share one label.  Labels only decrease and stay inside their
component, so the loop stops when a propagation changes no label; that needs
a number of rounds logarithmic in the component's diameter.  Each round's
labels are checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.skew import DEFAULT_MAX_HOT_KEYS, DEFAULT_MIN_HOT_ROWS, hot_keys, join_to_keyed
from crashlens.session import new_work_dir, work_root


def member_numbers(pairs: DataFrame, member: str) -> DataFrame:
    """(member, _id): distinct non-null members numbered in sort order.

    After the range-partitioned sort, ``monotonically_increasing_id`` grows
    with the sort order (partition index in the high bits, position within
    the partition in the low bits); the checkpoint fixes the numbers.
    """
    members = pairs.select(member).where(F.col(member).isNotNull()).distinct()
    return members.orderBy(member).withColumn("_id", F.monotonically_increasing_id()).checkpoint()


class _SplitEdges:
    """Edges split once on one key column.  Edges of hot keys (the heaviest,
    at most a bounded number) are checkpointed and join their keyed rows by
    broadcast where they lie, spread over all tasks.  All other edges are
    written once as a table bucketed by the key, with as many buckets as
    shuffle partitions: a join on the key then reads each bucket in place and
    shuffles only the keyed side (labels, one row per key), so the edges are
    not moved again in any round.  The table's files lie under the shared
    work folder; :meth:`close` removes them with the catalog entry."""

    def __init__(self, edges: DataFrame, key: str, max_hot_keys: int, min_hot_rows: int):
        spark = edges.sparkSession
        self.key = key
        self.hot = hot_keys(edges, [key], max_hot_keys, min_hot_rows).checkpoint()
        marked = F.broadcast(self.hot)
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"crashlens_edges_{uuid.uuid4().hex}"
        self.path = new_work_dir(spark, "edges-by-" + key)
        self._spark = spark
        try:
            # Repartitioning by the bucket key first makes every task write
            # one file per bucket, not one per bucket and input split.
            (
                edges.join(marked, [key], "left_anti")
                .repartition(buckets, key)
                .write.bucketBy(buckets, key)
                .option("path", self.path)
                .saveAsTable(self.table)
            )
            self.cold_edges = spark.table(self.table)
            self.hot_edges = edges.join(marked, [key], "left_semi").checkpoint()
        except Exception:
            self.close()
            raise

    def join(self, keyed: DataFrame) -> DataFrame:
        """Every edge joined to ``keyed``, which holds at most one row per key.
        Hot edges meet their keyed rows by broadcast; the broadcast holds at
        most one row per hot key."""
        hot_keyed = keyed.join(F.broadcast(self.hot), [self.key], "left_semi")
        cold = self.cold_edges.join(keyed, [self.key])
        return cold.unionByName(self.hot_edges.join(F.broadcast(hot_keyed), [self.key]))

    def close(self) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        files = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(files, True)


def component_labels(
    pairs: DataFrame,
    member: str,
    link: str,
    max_rounds: int = 200,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """(member, label, _label_id) for every member of ``pairs``: the label is
    the smallest member of its connected component and ``_label_id`` its
    number.

    Null members and links are ignored.  Raises ``RuntimeError`` if labels
    still change after ``max_rounds`` rounds.  A member or link with more
    than ``min_hot_rows`` pairs (among the ``max_hot_keys`` heaviest) is
    joined by bounded broadcast rather than in one task; so is a label shared
    by very many members, as in one giant component.
    """
    work_root(pairs.sparkSession)
    numbers = member_numbers(pairs, member)
    linked = pairs.where(F.col(link).isNotNull()).select(member, link)
    edges = (
        join_to_keyed(linked, numbers, [member], "inner", None, max_hot_keys, min_hot_rows)
        .select(F.col("_id").alias("m"), F.col(link).alias("k"))
        .distinct()
        .checkpoint()
    )
    splits: list[_SplitEdges] = []
    try:
        splits.append(_SplitEdges(edges, "m", max_hot_keys, min_hot_rows))
        splits.append(_SplitEdges(edges, "k", max_hot_keys, min_hot_rows))
        labels = _propagate(edges, *splits, max_rounds, max_hot_keys, min_hot_rows)
    finally:
        for split in splits:
            split.close()
    return _named(labels, numbers, member, max_hot_keys, min_hot_rows)


def _propagate(
    edges: DataFrame,
    by_member: _SplitEdges,
    by_link: _SplitEdges,
    max_rounds: int,
    max_hot_keys: int,
    min_hot_rows: int,
) -> DataFrame:
    """(m, label) at the fixpoint, checkpointed, so it no longer reads the
    edge tables."""
    labels = None
    for _ in range(max_rounds):
        if labels is None:
            # First round: every member is its own label, so a link's label is
            # simply its smallest member.
            link_label = edges.groupBy("k").agg(F.min("m").alias("label"))
        else:
            link_label = by_member.join(labels).groupBy("k").agg(F.min("label").alias("label"))
        # Hot and other edges both read the link labels; kept for the round,
        # they are computed once.  Only these labels (one row per link) move
        # to meet the bucketed edges; the edges stay where they are.
        link_label = link_label.persist(StorageLevel.MEMORY_AND_DISK)
        propagated = by_link.join(link_label).groupBy("m").agg(F.min("label").alias("label"))
        if labels is None:
            flagged = propagated.withColumn("changed", F.col("label") < F.col("m"))
        else:
            old = labels.select("m", F.col("label").alias("_old"))
            flagged = propagated.join(old, "m").withColumn("changed", F.col("label") < F.col("_old"))
        # A propagation that changes no label is the fixpoint: every member
        # then carries its component's smallest number.
        parent = propagated.select(F.col("m").alias("label"), F.col("label").alias("_pl"))
        jumped = (
            join_to_keyed(flagged, parent, ["label"], "left", None, max_hot_keys, min_hot_rows)
            .select("m", F.least("label", F.coalesce("_pl", "label")).alias("label"), "changed")
            .checkpoint()
        )
        link_label.unpersist()
        labels = jumped.select("m", "label")
        if jumped.where("changed").limit(1).count() == 0:
            return labels
    raise RuntimeError(f"labels still changing after {max_rounds} rounds")


def _named(
    labels: DataFrame, numbers: DataFrame, member: str, max_hot_keys: int, min_hot_rows: int
) -> DataFrame:
    """Replace member and label numbers by the members themselves.  Every
    member of a large component shares one label, so the label lookup goes
    through the hot-key join."""
    names = numbers.select(F.col("_id").alias("m"), F.col(member))
    label_names = numbers.select(F.col("_id").alias("label"), F.col(member).alias("_label_name"))
    with_member = labels.join(names, "m")
    return join_to_keyed(with_member, label_names, ["label"], "inner", None, max_hot_keys, min_hot_rows).select(
        member, F.col("_label_name").alias("label"), F.col("label").alias("_label_id")
    )


def vin_linked_crash_groups(
    units: DataFrame,
    min_size: int = 2,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """Crashes linked, directly or through other crashes, by sharing a VIN.

    One row per crash id in a group of at least ``min_size`` crash ids, with
    the group's smallest crash id and its size.  Pairs are taken from distinct
    (VIN, crash id) combinations, which equals using distinct unit rows.
    Group sizes are counted with a mergeable count and joined back through
    the hot-key join, since one group may hold a large share of all crashes.
    """
    pairs = units.where(F.col("VIN").isNotNull()).select("CRASH_ID", "VIN")
    if min_size > 1:
        # Most VINs occur in one crash only and link nothing.
        crashes = pairs.groupBy("VIN").agg(F.min("CRASH_ID").alias("_first"), F.max("CRASH_ID").alias("_last"))
        pairs = pairs.join(crashes.where("_first < _last").select("VIN"), "VIN", "left_semi")
    labels = component_labels(
        pairs, "CRASH_ID", "VIN", max_hot_keys=max_hot_keys, min_hot_rows=min_hot_rows
    )
    sizes = labels.groupBy("_label_id").agg(F.count(F.lit(1)).alias("group_size"))
    big = sizes.where(F.col("group_size") >= min_size)
    return join_to_keyed(labels, big, ["_label_id"], "inner", None, max_hot_keys, min_hot_rows).select(
        "CRASH_ID", F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )
