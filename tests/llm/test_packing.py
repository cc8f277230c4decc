"""Packing: nothing lost, nothing overlapping, hardly any padding. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_stretches_have_the_ids_of_the_whole_text():
    rng, known = random.Random(1), packing._Stretches(open(FILE, encoding="utf-8").read())
    letters = [*" \t\n\r\x0b\x1c\x1d\x85\xa0  　ab'1é東,.!²", *"      ", "'ll", *"üßÀ×÷ǅɏ\u0301", "überfluß", "<|endoftext|>", "Rivers", "level"]
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        assert np.frombuffer(known.ids(text), "<u4").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(6))
def test_plan_gives_each_piece_a_place_of_its_own(seed):
    rng, size = np.random.default_rng(seed), 64
    lengths = [rng.integers(1, 65, 500), rng.integers(1, 9, 900), np.full(77, 64), np.full(100, 33), rng.integers(20, 24, 301), np.array([], int)][seed]
    histogram = np.bincount(lengths, minlength=size + 1)
    slots = packing.plan_sequences(histogram, size)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    taken = np.zeros((len(lengths), size), dtype=int)
    for row, (length, first, sequence, together, offset) in enumerate(slots):
        last = slots[row + 1][1] if row + 1 < len(slots) and slots[row + 1][0] == length else histogram[length]
        for number in range(last - first):
            start = offset + number % together * length
            assert start + length <= size
            taken[sequence + number // together, start:start + length] += 1
    used = taken.any(1).sum()
    assert taken.max(initial=0) <= 1 and taken.sum() == lengths.sum()
    assert (np.diff(taken, axis=1) <= 0).all()  # gapless from the start
    least = max(-(-lengths.sum() // size), (lengths > size // 2).sum())
    assert used <= least * (1.1 if seed == 4 else 1.05) + 1  # few of the lengths from 20 to 23 add up to 64


def test_documents_come_back_from_their_sequences(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["river", "Level", "rose,", "überall", "42"], k=rng.randint(1, 90))) for _ in range(150)]
    texts += [None, "", "  \n ", "word " * 3000, "東京" * 500, texts[0]]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, sequence_id string, length int")
    packed = packing.pack(packing.token_pieces(docs.repartition(5), FILE, 100), 100)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    tokenizer, parts = Tokenizer.from_file(FILE), {}
    for r in sorted(packed.collect(), key=lambda r: r.piece):
        assert r.start == len(parts.setdefault(r.doc_id, [])) and (r.length == 100 or r.piece == 0)
        parts[r.doc_id] += whole[r.sequence_id][r.offset:r.offset + r.length].tolist()
    assert parts == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert max(map(len, whole.values())) <= 100 and sum(map(len, whole.values())) == sum(map(len, parts.values()))
    assert packing.pack(packing.token_pieces(docs.where("false"), FILE, 100), 100).count() == 0


def test_other_columns_of_pieces_pass_through(spark):
    pieces = spark.createDataFrame([(3, "a", 1, 2, 3, 4)] * 4, "length int, row string, task int, at int, number int, place int")
    found = packing.pack(pieces, 6)
    assert found.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted((r.sequence_id, r.offset) for r in found.collect()) == [(0, 0), (0, 3), (1, 0), (1, 3)]
