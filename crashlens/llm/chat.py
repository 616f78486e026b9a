"""Formatting conversations whose turns hold text, images, audio and documents.

A turn is a list of typed parts.  A visitor writes each part into the
conversation's text: text as it is, any attachment as a numbered placeholder,
recording what it refers to and how many tokens a model will put in its place.
Control strings in texts are escaped, so the result can be read back exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: The type of a turn's ``parts``.  ``amount`` is an image's pixels, an audio's seconds or a document's pages.
PARTS = "array<struct<kind:string,text:string,ref:string,amount:double>>"
FORMATTED = (
    "formatted string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<kind:string,ref:string,number:int,tokens:int>>, expanded_tokens long"
)
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PIXELS_PER_TOKEN, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28 * 28, 25, 600


def escape(text: str) -> str:
    """``<|`` never occurs in the result: a backslash parts the two, and one
    is added to those already there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Writes the parts of one conversation in order."""

    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        kind = part["kind"] or "text"
        visitor = getattr(self, f"visit_{kind}", None)
        if visitor is None:
            raise ValueError(f"unknown content part '{kind}'")
        return visitor(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._attached(part, max(1, math.ceil((part["amount"] or 0) / PIXELS_PER_TOKEN)))

    def visit_audio(self, part: dict) -> str:
        return self._attached(part, max(1, math.ceil((part["amount"] or 0) * TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> str:
        return self._attached(part, max(1, math.ceil((part["amount"] or 0) * TOKENS_PER_PAGE)))

    def _attached(self, part: dict, tokens: int) -> str:
        number = len(self.attachments)
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "number": number, "tokens": tokens})
        return f"<|{part['kind']}:{number}|>"


def _joined(parts: list[dict]) -> Iterator[dict]:
    """``parts`` with neighbouring texts as one, so that no control string can
    hide in the seam between two."""
    for is_text, run in groupby(parts, lambda part: (part["kind"] or "text") == "text"):
        if is_text:
            yield {"kind": "text", "text": "".join(part["text"] or "" for part in run)}
        else:
            yield from run


def format_turns(turns: list[dict], trained_role: str = "assistant") -> dict:
    """The text of one conversation (turns with ``role`` and ``parts``), the
    spans a model is trained on (what ``trained_role`` says, without marks),
    and the attachments."""
    visitor, written, loss, length = PartVisitor(), [], [], 0
    for turn in turns:
        head = TURN + escape(turn["role"] or "") + TEXT
        said = "".join(map(visitor.visit, _joined(turn["parts"] or [])))
        if turn["role"] == trained_role:
            loss.append({"start": length + len(head), "end": length + len(head) + len(said)})
        written.append(head + said + END)
        length += len(written[-1])
    tokens = sum(a["tokens"] for a in visitor.attachments)
    return {"formatted": "".join(written), "loss": loss, "attachments": visitor.attachments, "expanded_tokens": tokens}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation; attachments show as their placeholders."""
    turns = [turn.split(TEXT, 1) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(said[: -len(END)])) for role, said in turns]


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, parts).

    Turns are ordered by number, those without one first, and equal numbers by
    role and content; repeated rows are all written.  Null roles and texts
    count as empty; a null ``parts`` says nothing.
    """
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    types = StructType.fromDDL(f"conv_id {kind}, {FORMATTED}")
    arrow = to_arrow_schema(types)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                rows = whole.slice(start, 512).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": row["conv_id"], **format_turns(row["turns"], trained_role)} for row in rows], arrow
                )

    return grouped.mapInArrow(write, types)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per formatted conversation: counts and SHA-256 digests of the turns and
    of the text under the loss mask, both read back from the formatted text."""
    for batch in batches:
        rows = []
        for conv_id, formatted, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss"))):
            turns = read_turns(formatted)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            learned = "".join(unescape(formatted[span["start"] : span["end"]]) for span in loss)
            digest = lambda text: sha256(text.encode()).hexdigest()
            rows.append((conv_id, len(turns), digest(said), len(learned), digest(learned), len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        if rows:
            yield pa.record_batch([pa.array(column) for column in zip(*rows)], names=names)
