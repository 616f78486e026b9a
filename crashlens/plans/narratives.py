"""Terms named in officers' crash narratives, counted over current reports.

A term is one or more words; it matches a narrative that contains its words
in order, separated by any run of spaces, tabs or line breaks, and not run
into neighbouring letters, digits or underscores ("curve" matches "CURVE,"
but not "curves").  Case is ignored for ASCII letters.  The whole narrative
is searched, however long.

Each term becomes a boolean on every crash row before the current report of
a crash is chosen, so the shuffle that picks current reports moves a few
flags per row and never the narrative text itself.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.timeline import latest_crash_reports, utc_date

# Road and junction conditions counted when no terms are given.
DEFAULT_TERMS = ("wet road", "curve", "intersection")

_WORD = re.compile(r"[a-z0-9]+")
_EDGE = "[^a-z0-9_]"


def normalize_term(term: str) -> str:
    """The term in lower case with single spaces; words are ASCII letters and digits."""
    words = term.lower().split() if term.isascii() else []
    if not words or not all(_WORD.fullmatch(w) for w in words):
        raise ValueError(f"a term is one or more words of ASCII letters and digits: {term!r}")
    return " ".join(words)


def term_pattern(term: str) -> str:
    """Regular expression matching the term in ASCII-lower-cased text."""
    words = normalize_term(term).split(" ")
    return f"(^|{_EDGE})" + "[ \t\r\n]+".join(words) + f"({_EDGE}|$)"


def fold_case(text: Column) -> Column:
    """The text with ASCII capitals lower-cased; other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def names_term(folded: Column, term: str) -> Column:
    """True when case-folded text (see :func:`fold_case`) names the term, false for null."""
    return F.coalesce(folded.rlike(term_pattern(term)), F.lit(False))


def mentions(text: Column, term: str) -> Column:
    """True when the text names the term, false for null text."""
    return names_term(fold_case(text), term)


def _term_names(terms) -> list[str]:
    names = list(dict.fromkeys(normalize_term(t) for t in terms))
    if not names:
        raise ValueError("at least one term is needed")
    return names


def _flagged_current(crashes: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """The current report of each crash: the ``keep`` columns and one flag
    ``_m<i>`` per term.  The flags are computed on every row before the
    current report is chosen, so only flags are shuffled, never the text."""
    flags = [f"_m{i}" for i in range(len(names))]
    # The text is folded once and kept in its own projection, then tested
    # once per term.
    folded = crashes.select(
        "CRASH_ID", "RPT_VERSION_NBR", *keep, fold_case(F.col("NARRATIVE")).alias("_text")
    )
    flagged = folded.select(
        "CRASH_ID",
        "RPT_VERSION_NBR",
        *keep,
        *[names_term(F.col("_text"), t).alias(f) for t, f in zip(names, flags)],
    )
    return latest_crash_reports(flagged, with_versions=False)


def _counts_per_term(current: DataFrame, group: Column, group_name: str, names: list[str]) -> DataFrame:
    """Per group and term: current reports, those naming the term, and the share."""
    flags = [f"_m{i}" for i in range(len(names))]
    per_group = current.groupBy(group.alias(group_name)).agg(
        F.count(F.lit(1)).alias("crashes"),
        *[F.count(F.when(F.col(f), 1)).alias(f) for f in flags],
    )
    per_term = F.array(
        *[F.struct(F.lit(t).alias("term"), F.col(f).alias("mentioning")) for t, f in zip(names, flags)]
    )
    return per_group.select(group_name, "crashes", F.inline(per_term)).select(
        group_name,
        "term",
        "crashes",
        "mentioning",
        (F.col("mentioning") / F.col("crashes")).alias("mention_share"),
    )


def narrative_keyword_counts(crashes: DataFrame, terms=DEFAULT_TERMS) -> DataFrame:
    """Per current severity and term: current reports, those whose narrative
    names the term, and the share.  Every severity present lists every term,
    with zero where no narrative names it."""
    names = _term_names(terms)
    current = _flagged_current(crashes, names, ["CRASH_SEV_ID"])
    return _counts_per_term(current, F.col("CRASH_SEV_ID"), "CRASH_SEV_ID", names)


def narrative_term_monthly_trend(crashes: DataFrame, terms=DEFAULT_TERMS) -> DataFrame:
    """Per UTC month of occurrence ('yyyy-MM', from the current report) and
    term: current reports, those whose narrative names the term, and the
    share, to follow seasonal conditions such as wet roads over time."""
    names = _term_names(terms)
    current = _flagged_current(crashes, names, ["CRASH_TS"])
    month = F.date_format(utc_date("CRASH_TS"), "yyyy-MM")
    return _counts_per_term(current, month, "month", names)


_CURRENT_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION_NBR DESC) AS rn
                  FROM crashes) x WHERE rn = 1)"""


def _term_counts_sql(term: str, pattern: str) -> str:
    return f"""
SELECT CRASH_SEV_ID, '{term}' AS term, count(*) AS crashes,
       count(*) FILTER (WHERE regexp_matches(
           translate(NARRATIVE, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{pattern}')) AS mentioning,
       mentioning / count(*) AS mention_share
FROM {_CURRENT_SQL} c
GROUP BY CRASH_SEV_ID"""


NARRATIVE_KEYWORD_COUNTS_SQL = " UNION ALL ".join(
    [
        _term_counts_sql("wet road", r"(^|[^a-z0-9_])wet[ \t\r\n]+road([^a-z0-9_]|$)"),
        _term_counts_sql("curve", r"(^|[^a-z0-9_])curve([^a-z0-9_]|$)"),
        _term_counts_sql("intersection", r"(^|[^a-z0-9_])intersection([^a-z0-9_]|$)"),
    ]
)


def _term_monthly_sql(term: str, pattern: str) -> str:
    return f"""
SELECT strftime(timezone('UTC', CRASH_TS), '%Y-%m') AS month, '{term}' AS term, count(*) AS crashes,
       count(*) FILTER (WHERE regexp_matches(
           translate(NARRATIVE, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{pattern}')) AS mentioning,
       mentioning / count(*) AS mention_share
FROM {_CURRENT_SQL} c
GROUP BY 1"""


NARRATIVE_TERM_MONTHLY_TREND_SQL = " UNION ALL ".join(
    [
        _term_monthly_sql("wet road", r"(^|[^a-z0-9_])wet[ \t\r\n]+road([^a-z0-9_]|$)"),
        _term_monthly_sql("curve", r"(^|[^a-z0-9_])curve([^a-z0-9_]|$)"),
        _term_monthly_sql("intersection", r"(^|[^a-z0-9_])intersection([^a-z0-9_]|$)"),
    ]
)
