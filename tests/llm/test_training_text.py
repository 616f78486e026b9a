"""Packing and chat formatting: exact round trips on texts made up here."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm import chat, packing
from crashlens.llm.tokens import Encoder

TEXTS = ["", None, "a", " two  spaces ", "<|endoftext|> is text", "it's\n\n\tété 12x", "word " * 3000, "word " * 3000, "b" * 999]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return f"{folder}/byte_bpe_50k.json"


def test_pieces_hold_all_ids_and_sequences_have_no_gaps(spark, tokenizer_file):
    capacity, end = 64, 2
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for text in TEXTS]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    with open(tokenizer_file, encoding="utf-8") as file:
        rows = packing.pack(packing.cut_pieces(docs, file.read(), capacity, end), capacity).collect()
    pieces, sequences = {}, {}
    for row in rows:
        own = np.array(ids[row["doc_id"]][row["start"] : row["start"] + row["length"]], "<u4")
        assert row["ids_crc32"] == zlib.crc32(own.tobytes())
        pieces.setdefault(row["doc_id"], []).append((row["piece"], row["length"]))
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for doc_id, expected in enumerate(ids):
        lengths = [length for _, length in sorted(pieces[doc_id])]
        assert sum(lengths) == len(expected) and all(length == capacity for length in lengths[1:])
    for places in sequences.values():
        end_of_last = 0
        for offset, length in sorted(places):
            assert offset == end_of_last
            end_of_last += length
        assert end_of_last <= capacity


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "a" + " " * 1_000_001 + "b", "\n" * 1_000_001], ids=["added", "spaces", "breaks"])
def test_added_tokens_and_endless_blanks_get_the_ids_of_the_tokenizer(tokenizer_file, text):
    with open(tokenizer_file, encoding="utf-8") as file:
        found = Encoder(file.read()).encode(text)
    assert found.tolist() == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 99), min_size=1, max_size=80), st.integers(0, 5))
def test_crossover_keeps_every_piece_once(lengths, seed):
    packed = packing.evolve(lengths, 100, seed, [])
    assert sorted(p for s in packed for p in s) == list(range(len(lengths)))
    assert all(sum(lengths[p] for p in s) <= 100 for s in packed)
    assert len(packed) <= len(packing.best_fit(list(range(len(lengths))), lengths, 100, []))


@pytest.mark.parametrize("exact", [False, True], ids=["middle lengths", "exact triplets"])
def test_search_closes_half_of_the_gap_that_best_fit_leaves(exact):
    """No packing can have fewer sequences than the total length fills."""
    chance = np.random.default_rng(1)
    if exact:
        pairs = chance.integers(200, 412, (1000, 2))
        lengths = np.column_stack([pairs, 1024 - pairs.sum(1)]).ravel().tolist()
    else:
        lengths = chance.integers(300, 381, 3000).tolist()
    fewest = -(-sum(lengths) // 1024)
    plain = len(packing.best_fit(list(range(3000)), lengths, 1024, []))
    assert len(packing.evolve(lengths, 1024, 1, [])) - fewest < (plain - fewest) / 2


def test_packing_accepts_empty_tables_and_other_columns(spark):
    pieces = spark.range(50).select((F.col("id") % 9 + 1).alias("length"), F.lit("x").alias("group"))
    packed = packing.pack(pieces, 10)
    assert packed.columns == ["length", "group", "sequence_id", "offset"] and packed.count() == 50
    assert packing.pack(pieces.limit(0), 10).count() == 0


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|turn|>", ""]), st.text("<|\\>turnxé\n")), max_size=5))
def test_turns_read_back_as_they_were(turns):
    part = lambda text: {"kind": "text", "text": text, "ref": None, "amount": None}
    made = chat.format_turns([{"role": role, "parts": [part(text)]} for role, text in turns])
    assert chat.read_turns(made["formatted"]) == turns
    learned = [chat.unescape(made["formatted"][s["start"] : s["end"]]) for s in made["loss"]]
    assert learned == [text for role, text in turns if role == "assistant"]


PIECES = st.text("<|\\>turnédx") | st.sampled_from(["<", "|", "|turn|>", "<|end|><|turn|>assistant<|text|>", None, 0])


@given(st.lists(st.lists(PIECES, max_size=6), min_size=1, max_size=4))
def test_texts_in_several_parts_never_make_another_turn(turns):
    """Texts are made up to look like marks once joined; 0 stands for an image."""
    part = lambda piece: {"kind": "image" if piece == 0 else "text", "text": piece or None, "ref": "i", "amount": 1.0}
    made = chat.format_turns([{"role": "user", "parts": [part(piece) for piece in pieces]} for pieces in turns])
    images = iter(range(99))
    said = ["".join(f"<|image:{next(images)}|>" if piece == 0 else piece or "" for piece in pieces) for pieces in turns]
    assert chat.read_turns(made["formatted"]) == [("user", text) for text in said]


def test_attachments_become_numbered_placeholders(spark):
    """Made-up turns with each kind of part, a null text and no parts at all."""
    rows = [
        (1, 1, "assistant", [("text", "A cat.", None, None)]),
        (1, 0, "user", [("image", None, "cat.png", 7840.0), ("text", None, None, None), ("audio", None, "a.wav", 2.0)]),
        (2, None, None, None),
        (2, 0, "user", [("document", None, "d.pdf", 3.0)]),
    ]
    made = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PARTS}"))
    one, two = made.orderBy("conv_id").collect()
    assert chat.read_turns(one["formatted"]) == [("user", "<|image:0|><|audio:1|>"), ("assistant", "A cat.")]
    assert [(a["ref"], a["tokens"]) for a in one["attachments"]] == [("cat.png", 10), ("a.wav", 50)]
    assert two["expanded_tokens"] == 1800 and chat.read_turns(two["formatted"])[0] == ("", "")
