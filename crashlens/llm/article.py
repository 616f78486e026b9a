"""Extracting the article of a web page with a graphical model over its tree.

Each node of the page, element or text, is either part of the article or not.
A node's own features (kind, names, length, links, punctuation, share of the page)
speak for or against it, and each kind of child has potentials for agreeing or
disagreeing with its parent.  These are chances of the child's state given the
parent's, so a child that has nothing to say for itself doesn't sway its parent, and
hundreds of them don't either.  Messages passed from the leaves to the root and
back, summing over both states of every node, give the exact chance of each
text to be part of the article.  The same messages give the gradient by which the
weights are learned from labelled pages.  Many pages are worked at once, level by
level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crashlens.llm.page_layouts import labelled_pages
from crashlens.llm.pages import KINDS, Page, read_page
from crashlens.llm.tables import slices

LABELLED_PAGES = 2000
STEPS = 200
SLICE_BYTES = 4 << 20
#: Buckets of each measure of a node; see ``_measures``.
_LENGTHS, _SHARES, _STOPS = 16, np.array([0.002, 0.01, 0.05, 0.15, 0.3, 0.5, 0.7, 0.9]), np.array([1, 2, 4, 8, 16, 64])


@dataclass
class Forest:
    """The nodes of many pages: their parents (-1 for a page), levels, and features."""

    parents: np.ndarray
    levels: list[np.ndarray]
    kinds: np.ndarray
    measures: np.ndarray
    named: np.ndarray
    names: np.ndarray


def _measures(kinds: np.ndarray, ends: np.ndarray, length: np.ndarray, linked: np.ndarray, stops: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Bucket numbers of every node, one column per measure, none shared by two
    measures.  A text is measured by its length, links and punctuation; an element
    with several texts also by their number and by the shares of the page in and
    before it.  An element with one text leaves it to that to speak: bucket 0."""
    own = np.arange(len(kinds))
    inside = lambda values: (total := np.append(0, np.cumsum(values)))[ends] - total[own]
    before = lambda values: (total := np.append(0, np.cumsum(values)))[own] - total[page]
    chars, texts, whole = inside(length), inside(kinds == 0), np.maximum(1, inside(length)[page])
    several, text = texts > 1, kinds == 0
    columns, first = [], 1
    for bucket, buckets, of_texts in (
        (np.minimum(np.frexp(chars)[1], _LENGTHS - 1), _LENGTHS, True),
        (np.searchsorted([0.01, 0.2, 0.5, 0.8], inside(linked) / np.maximum(1, chars)), 5, True),
        (np.searchsorted(_STOPS, inside(stops), "right"), 7, True),
        (np.searchsorted(_STOPS, texts, "right"), 7, False),
        (np.searchsorted(_SHARES, chars / whole), 9, False),
        (np.searchsorted(_SHARES, before(length) / whole), 9, False),
    ):
        for nodes in [several, text][: 1 + of_texts]:
            columns.append(np.where(nodes, bucket + first, 0))
            first += buckets
    return np.stack(columns, axis=1)


MEASURES = 1 + 2 * (_LENGTHS + 5 + 7) + 7 + 9 + 9


def forest(pages: list[Page], vocabulary: dict[str, int]) -> Forest:
    """All ``pages`` together; names that ``vocabulary`` lacks say nothing."""
    sizes = np.array([len(page.kinds) for page in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined = lambda values: np.array([value for page in pages for value in values(page)], np.int64)
    parents, kinds = joined(lambda page: page.parents), joined(lambda page: page.kinds)
    parents = np.where(parents < 0, -1, parents + first)
    measures = _measures(
        kinds, joined(lambda page: page.ends) + first, joined(lambda page: map(len, page.texts)),
        joined(lambda page: page.linked), joined(lambda page: page.stops), first,
    )
    levels, level = [], np.flatnonzero(parents < 0)
    order = np.argsort(parents, kind="stable")
    sorted_parents = parents[order]
    while len(level):
        levels.append(level)
        low, high = (np.searchsorted(sorted_parents, level, side) for side in ("left", "right"))
        count = high - low
        level = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    found = [
        (node, vocabulary[name])
        for node, names in enumerate(names for page in pages for names in page.names) if names
        for name in names if name in vocabulary
    ]
    named, names = np.array(found, np.int64).reshape(-1, 2).T
    return Forest(parents, levels, kinds, measures, named, names)


@dataclass
class ArticleModel:
    """Weights for being part of the article, and per kind of child the log
    chances of (parent's state, its own state), before each pair is scaled to one."""

    vocabulary: dict[str, int]
    kinds: np.ndarray
    measures: np.ndarray
    names: np.ndarray
    pairs: np.ndarray

    def messages(self, trees: Forest) -> tuple[np.ndarray, np.ndarray]:
        """For every node the log odds of being part of the article, and the
        chances of all four states of (parent, node)."""
        belief = self.kinds[trees.kinds] + self.measures[trees.measures].sum(1)
        belief += np.bincount(trees.named, self.names[trees.names], len(belief))
        pairs = (self.pairs - np.logaddexp(self.pairs[:, :, :1], self.pairs[:, :, 1:]))[trees.kinds]
        upward = np.zeros(len(belief))
        for level in reversed(trees.levels[1:]):
            b, p = belief[level], pairs[level]
            upward[level] = np.logaddexp(p[:, 1, 0], p[:, 1, 1] + b) - np.logaddexp(p[:, 0, 0], p[:, 0, 1] + b)
            np.add.at(belief, trees.parents[level], upward[level])
        both = np.zeros((len(belief), 2, 2))
        for level in trees.levels[1:]:
            # What the parent believes without this child.
            rest = belief[trees.parents[level]] - upward[level]
            joint = pairs[level].copy()
            joint[:, 1] += rest[:, None]
            joint[:, :, 1] += belief[level][:, None]
            joint -= joint.max((1, 2), keepdims=True)
            belief[level] = np.logaddexp(joint[:, 0, 1], joint[:, 1, 1]) - np.logaddexp(joint[:, 0, 0], joint[:, 1, 0])
            chance = np.exp(joint)
            both[level] = chance / chance.sum((1, 2), keepdims=True)
        return belief, both


def _states(page: Page, text: str) -> np.ndarray:
    """1 for nodes of a labelled page that belong to its article, else 0: texts
    that match a line of ``text``, the smallest element that holds them all, and
    the elements in it whose text mostly matches.  An article can so hold adverts
    or comments, which don't belong to it."""
    leaves = [node for node, kind in enumerate(page.kinds) if kind == 0]
    state = np.zeros(len(page.kinds), int)
    matched = SequenceMatcher(None, [page.texts[node] for node in leaves], text.split("\n"), autojunk=False)
    for block in matched.get_matching_blocks():
        state[leaves[block.a : block.a + block.size]] = 1
    found = np.flatnonzero(state)
    if not len(found):
        return state
    length = np.array([len(text) for text in page.texts])
    total, part = np.append(0, np.cumsum(length)), np.append(0, np.cumsum(length * state))
    ends, own = np.array(page.ends), np.arange(len(length))
    inside, matching = total[ends] - total[own], part[ends] - part[own]
    # Ancestors hold the first and the last match; of those with the same text the outermost counts.
    holding = np.flatnonzero((own <= found[0]) & (ends > found[-1]))
    root = holding[inside[holding] == inside[holding[-1]]][0]
    within = (own >= root) & (own < ends[root])
    return np.where(length > 0, state, within & (2 * matching > inside) | (own == root)).astype(int)


def train(labelled: Iterable[tuple[str, str]] | None = None, steps: int = STEPS) -> ArticleModel:
    """A model fitted to pages with the text that extraction should give, one
    line per block.  Without any, pages in common layouts serve (``LABELLED_PAGES``
    of them).  The pages are held in memory, so give a sample of some thousands."""
    examples = list(labelled_pages(LABELLED_PAGES) if labelled is None else labelled)
    pages = [read_page(html) for html, _ in examples]
    counts: dict[str, int] = {}
    for page in pages:
        for name in {name for names in page.names for name in names}:
            counts[name] = counts.get(name, 0) + 1
    vocabulary = {name: number for number, name in enumerate(sorted(name for name, n in counts.items() if n > 2))}
    model = ArticleModel(vocabulary, *map(np.zeros, (len(KINDS), MEASURES, len(vocabulary), (len(KINDS), 2, 2))))
    if not pages:
        return model
    trees = forest(pages, vocabulary)
    state = np.concatenate([_states(page, text) for page, (_, text) in zip(pages, examples)])
    child = trees.parents >= 0
    seen = np.zeros((len(state), 2, 2))
    seen[child, state[trees.parents[child]], state[child]] = 1

    def summed(values: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(keys, values, size)

    weights = [model.kinds, model.measures, model.names, model.pairs]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        belief, both = model.messages(trees)
        missed = state - 1 / (1 + np.exp(-np.clip(belief, -500, 500)))
        apart = (seen - both).reshape(-1, 4)
        chance = 1 / (1 + np.exp(model.pairs[:, :, ::-1] - model.pairs))
        gradients = [
            summed(missed, trees.kinds, len(KINDS)),
            summed(np.repeat(missed, trees.measures.shape[1]), trees.measures.ravel(), MEASURES),
            summed(missed[trees.named], trees.names, len(vocabulary)),
            np.stack([summed(apart[:, i], trees.kinds, len(KINDS)) for i in range(4)], axis=1).reshape(-1, 2, 2),
        ]
        gradients[3] -= chance * gradients[3].sum(2, keepdims=True)
        # Adam, with weights drawn towards zero.
        for weight, gradient, m, s in zip(weights, gradients, mean, square):
            gradient = (gradient - weight) / len(pages)
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient**2 - s)
            weight += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def article_texts(pages: list[Page], model: ArticleModel) -> list[str]:
    """The article of each page, one line per block."""
    if not pages:
        return []
    belief = model.messages(forest(pages, model.vocabulary))[0]
    texts, first = [], 0
    for page in pages:
        own = belief[first : first + len(page.kinds)]
        texts.append("\n".join(text for text, odds in zip(page.texts, own) if text and odds >= 0))
        first += len(page.kinds)
    return texts


def extract_articles(pages: DataFrame, model: ArticleModel) -> DataFrame:
    """``pages`` with ``text``, the article in their column ``html``, in place of
    that column.  A page without an article, null or empty, has an empty text.
    Every row stands for itself, repeated ones too; an older column ``text`` gives way.
    """
    kept = [name for name in pages.columns if name not in ("html", "text")]
    pages = pages.select(*kept, "html")
    schema = StructType([pages.schema[name] for name in kept]).add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", SLICE_BYTES):
            texts = article_texts([read_page(html) for html in batch["html"].to_pylist()], model)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], schema.fieldNames())

    return pages.mapInArrow(extract, schema)
