"""Pack tokenised documents into fixed windows by multiway differencing.

Each task tokenises its documents, cuts them into pieces of at most one
window, and packs the pieces that do not fill a window alone.  Packing works
on groups of bounded size inside the task, so no token is shuffled and no task
holds more than one group.  In a group, every piece starts as a partial
partition (one loaded bin, the others empty); the two partitions with the
largest imbalance are merged, heaviest bin onto lightest, until one partition
is left.  Its bins are near-equal; when one exceeds the capacity, the group is
packed again with one more window.

Edge cases: a null or empty text is one end-of-text token; rows with equal or
null ids are packed as separate documents.
"""

from __future__ import annotations

import base64
import heapq
import os
from bisect import insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import words as W
from eventide.llm.stages import prepare
from eventide.session import table_path

CAPACITY = 2048
END_OF_DOCUMENT = 1
GROUP_TOKENS = 1 << 19
GROUP_PIECES = 1 << 14
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A byte-level BPE tokenizer from a rank file."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def difference(sizes: list[int], bins: int) -> list[list[int]]:
    """Karmarkar-Karp: split items into ``bins`` near-equal bins; returns the item numbers of each.

    A partition keeps only its loaded bins, lightest first; the others are
    empty, so merging touches only as many bins as the smaller partition has.
    """
    # heap entries: (-imbalance, tie break, loaded bins as (load, items))
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        if len(a) < len(b):
            a, b = b, a
        # b's heaviest bins go to a's empty bins, the others onto a's lightest
        free = bins - len(a)
        b.reverse()
        changed = b[:free] + [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a, b[free:], strict=False)]
        del a[:max(0, len(b) - free)]
        if len(changed) * 8 < len(a):
            for x in changed:
                insort(a, x)
        else:
            a += changed
            a.sort()
        low = a[0][0] if len(a) == bins else 0
        heapq.heappush(heap, (low - a[-1][0], tie, a))
    return [items for _, items in heap[0][2]] if heap else []


def pack_group(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, as few as differencing can fill."""
    count = -(-sum(sizes) // capacity)
    while True:
        found = difference(sizes, count)
        if all(sum(sizes[i] for i in items) <= capacity for items in found):
            return found
        count += 1


def _tokens(texts: pa.Array, path: str):
    encode = load_tokenizer(path).encode_to_numpy
    for text in texts.to_pylist():
        ids = encode(text, disallowed_special=()) if text else np.zeros(0, np.uint32)
        yield np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers.
    ``padded`` is the length the sequence is stored at: its own length when
    that is a power of two, else the capacity.
    """
    prepare(docs.sparkSession, 500)
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded"]

    def run(batches):
        sequence = TaskContext.get().partitionId() << 40
        waiting, held = [], 0

        def rows(packed):
            nonlocal sequence
            out = []
            for pieces in packed:
                used = sum(len(p[2]) for p in pieces)
                padded = used if used & (used - 1) == 0 else capacity
                at = 0
                for owner, start, ids, total in pieces:
                    out.append((owner, start, len(ids), ids.tobytes(), total, sequence, at, padded))
                    at += len(ids)
                sequence += 1
            columns = list(zip(*out, strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type)] + [
                    pa.array(c, pa.binary() if n == "ids" else pa.int64())
                    for n, c in zip(names[1:], columns[1:], strict=True)], names)

        def flush():
            return rows([[waiting[i] for i in items]
                         for items in pack_group([len(p[2]) for p in waiting], capacity)])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part in W.slices(batch, "text", 1 << 20):
                full = []
                for owner, ids in zip(part.column("doc_id").to_pylist(),
                                      _tokens(part.column("text"), tokenizer), strict=True):
                    whole = len(ids) // capacity * capacity
                    full += [[(owner, i, ids[i:i + capacity], len(ids))] for i in range(0, whole, capacity)]
                    if whole < len(ids):
                        waiting.append((owner, whole, ids[whole:], len(ids)))
                        held += len(ids) - whole
                    if held >= group_tokens or len(waiting) >= GROUP_PIECES:
                        yield flush()
                        waiting, held = [], 0
                if full:
                    yield rows(full)
        if waiting:
            yield flush()

    return source.mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long, padded long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the training sequences, with a checksum per piece."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "padded")
