"""Packed sequences rebuild every document exactly and waste little space."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.packing import difference, pack_documents, pack_group

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_round_trip_against_the_reference_tokenizer(spark):
    # texts made up for the test
    texts = [None, "", "plain words here", "<|endoftext|> is text", "tabs\t\t\n  spaces   é 日本 1234",
             "word and more " * 4000, "a", "a"] + [f"text number {i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        got = []
        for start, ids in sorted(pieces[i]):
            assert start == len(got)
            got += ids
        assert got == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    used = sum(r.length for r in rows)
    stored = sum({r.sequence_id: r.padded for r in rows}.values())
    assert stored - used <= 2 * 2048


def test_differencing_gives_near_equal_windows():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 2048, 3000).tolist()
    found = difference(sizes, 1500)
    loads = [sum(sizes[i] for i in items) for items in found]
    assert sorted(i for items in found for i in items) == list(range(3000))
    assert max(loads) <= 1.35 * sum(sizes) / 1500
    packed = pack_group(sizes, 2048)
    assert max(sum(sizes[i] for i in items) for items in packed) <= 2048
    assert len(packed) <= 1.02 * sum(sizes) / 2048 + 1


def test_more_windows_when_three_pieces_cannot_share_two():
    assert len(pack_group([1500, 1500, 1000], 2048)) == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0
