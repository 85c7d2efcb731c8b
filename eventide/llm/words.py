"""Arrow text columns as flat numpy arrays: bytes, words, lines and their hashes.

Everything works on the UTF-8 bytes of a whole batch at once.  White space and
line ends are ASCII, so cutting at them never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)
BLOCK_WORDS = 100_000
BATCH_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text each."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs without a break character; no run crosses a text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def owners(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row whose text holds each start."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int = BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (spans are in order and do not overlap)."""
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), BLOCK_WORDS):
        s, e = starts[i:i + BLOCK_WORDS], ends[i:i + BLOCK_WORDS]
        part = data[s[0]:e[-1]].astype(np.uint64) + np.uint64(1)
        powers = _powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers, out=sums[1:])
        s, e = s - s[0], e - s[0]
        # dividing by the power at the start makes the hash independent of the place
        inverse = _powers(len(part), pow(BASE, -1, 1 << 64))
        out[i:i + BLOCK_WORDS] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
    return out


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every ``n`` consecutive items; doubling lengths keeps it to log(n) passes."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total, done, power, width = None, 0, hashes, 1
    while True:
        if n & width:
            part = power[done:done + len(hashes) - n + 1]
            shift = np.uint64(pow(int(STEP), done, 1 << 64))
            total = part * shift if total is None else total + part * shift
            done += width
        if done == n:
            return mix(total)
        power = power[:-width] + power[width:] * np.uint64(pow(int(STEP), width, 1 << 64))
        width *= 2


def within(owner: np.ndarray, n: int) -> np.ndarray:
    """Which windows of ``n`` items lie inside one text."""
    return owner[:len(owner) - n + 1] == owner[n - 1:] if len(owner) >= n else np.zeros(0, bool)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """Each row's spans as one text, with single spaces between them."""
    # each span with the byte after it, except a row's last one
    more = np.zeros(len(starts), np.int64)
    more[:-1] = owner[1:] == owner[:-1]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    np.add.at(edge, ends + more, -1)
    taken = np.cumsum(edge[:-1], dtype=np.int8) > 0
    clean = np.where(SPACE[data], np.uint8(0x20), data)[taken]
    to = np.concatenate(([0], np.cumsum(np.bincount(owner, ends - starts + more, rows)))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(to), pa.py_buffer(clean)).cast(pa.string())
