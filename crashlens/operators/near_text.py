"""Finding texts that are one typing error apart, without comparing all pairs.

A typing error lies in one third of a text and leaves the other two as they are.  So
each text is grouped three times, by all of it but a third, and only texts that share
a group are looked at further.  Within a group, texts that differ in one character are
equal once it is left out of both, and a text with a character too many equals the
other once it is left out.  So each text is listed once under its third, and once under
what remains of it without each of its characters; both kinds of error are found in the
same lists.  A list has at most the alphabet for each place of a third, and one text more.

Just the groups are moved between tasks; their lists stay within the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The place of a text that is listed with all its characters.
WHOLE = 0
THIRDS = 3


def _almost_equal(known: DataFrame, text: str, within: list[str]) -> DataFrame:
    """``known`` once per third of ``text``, with ``group``, a hash of everything else.

    ``start`` and ``end`` tell how many characters lie before the third and up to its
    end.  Thirds are measured on an even length, so that a text and one with a character
    more are cut alike; a text of even length is therefore also cut as the ``longer`` of
    two.  Texts that are alone in their group are left out.
    """
    characters = F.char_length(text)
    even = characters - characters % 2
    cuts = F.array(F.struct(even.alias("length"), F.lit(False).alias("longer")))
    shorter = F.array(F.struct((even - 2).alias("length"), F.lit(True).alias("longer")))
    cut = known.select(*within, text, F.inline(F.when((characters > 0) & (characters % 2 == 0), F.concat(cuts, shorter)).otherwise(cuts)))
    bound = lambda number: F.floor(F.col("length") * number / THIRDS).cast("int")
    thirds = F.array(*[
        F.struct(bound(n).alias("start"), bound(n + 1).alias("end"), F.lit(n == THIRDS - 1).alias("last")) for n in range(THIRDS)
    ])
    cut = cut.select(*within, text, "length", "longer", F.inline(thirds)).where("start < end OR last")
    kept = F.col("length") - F.col("end")
    rest = [F.substring(text, F.lit(1), F.col("start")), F.substring(text, characters - kept + 1, kept)]
    grouped = cut.select(
        *within, text, "longer", "start", "end", "last", (characters - kept - F.col("start")).alias("size"),
        F.xxhash64(*within, "length", "start", *rest).alias("group"),
    )
    return grouped.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("group"))).where("members > 1")


def _listed(known: DataFrame, text: str, within: list[str]) -> DataFrame:
    """The texts of :func:`_almost_equal`, each under its third (``place`` 0) and under the
    third without the character at each ``place``; ``list`` is a hash of that."""
    third = F.substring(text, F.col("start") + 1, F.col("size"))
    places = F.when(F.col("size") > 0, F.sequence(F.lit(1), "size")).otherwise(F.array().cast("array<int>"))
    before = lambda place: F.substring(third, F.lit(1), place - 1)
    after = lambda place: F.substring(third, place + 1, F.col("size"))
    character = lambda place: F.substring(third, place, F.lit(1))

    def listed(rest: Column, place: Column, first: Column) -> Column:
        return F.struct(F.xxhash64(rest).alias("list"), place.alias("place"), first.alias("first"))

    # Leaving out any of several equal neighbours gives the same rest, so the first stands for all where others lack one.
    first = lambda place: (place == 1) | (character(place) != character(place - 1))
    shortened = F.transform(places, lambda place: listed(F.concat(before(place), after(place)), place, first(place)))
    itself = F.array(listed(third, F.lit(WHOLE), F.lit(False)))
    return known.select(*within, text, "group", "end", "last", "longer", F.inline(F.concat(shortened, itself)))


def one_edit_apart(texts: DataFrame, text: str, within: list[str]) -> DataFrame:
    """(*within, one, other) for each pair of different ``text`` values with equal
    ``within`` columns where one becomes the other by replacing, adding or removing
    one character; ``one`` is the smaller.

    Null matches nothing, and repeated rows count once.  Groups and lists are found by
    hashes, so every pair is compared in full before it is returned.
    """
    known = _almost_equal(texts.select(*within, text).dropna().distinct(), text, within)
    # The rows of a group are in one task already, so this aggregation moves none.
    entry = F.struct("place", "first", F.col(text).alias("text"), "longer")
    lists = _listed(known, text, within).groupBy(
        "group", "list", "end", "last", *within
    ).agg(F.collect_list(entry).alias("texts")).where(F.size("texts") > 1)
    # A text meets those that differ from it in the same place, or those with a character more.
    one = lists.select(*within, "end", "last", "texts", F.explode("texts").alias("one"))
    partners = F.filter("texts", lambda other: F.when(F.col("one.place") == WHOLE, other.first).otherwise(
        (other.place == F.col("one.place")) & (other.text > F.col("one.text"))
    ))
    pairs = one.select(*within, "end", "last", "one.longer", F.col("one.text").alias("a"), F.explode(partners).alias("b"))
    # A pair may share several groups.  It counts where its first difference is, and not where both are cut as the longer.
    start = lambda side: F.substring(side, F.lit(1), F.col("end"))
    pairs = pairs.where(~(F.col("longer") & F.col("b.longer")) & (F.col("last") | (start("a") != start("b.text")))).where(
        F.levenshtein("a", "b.text", 1) == 1
    )
    return pairs.select(*within, F.least("a", "b.text").alias("one"), F.greatest("a", "b.text").alias("other"))
