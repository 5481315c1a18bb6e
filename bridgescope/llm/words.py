"""Words, lines and their 64-bit hashes, computed with numpy over many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Texts are taken from Arrow string columns as one UTF-8 buffer, in slices of about
``SLICE_BYTES``, so memory stays bounded whatever the batch; a single longer text is a slice alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 16

# An odd 64-bit base for polynomial hashes, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xBF58476D1CE4E5B9)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept between calls up to the slice size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES,
           rows: int = SLICE_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets of the rows in them); a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), row + rows, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Spans:
    """Byte spans (words or lines) of a slice of texts, with a hash and a text number each."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends = starts, ends
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
        self.hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
        self.first = np.searchsorted(starts, offsets)  # of each text, and the end
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(offsets) - 1), self.counts)


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    return runs(data, offsets, SPACE)


def runs(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Spans:
    """The runs of bytes that are not in the table ``breaks``; none crosses texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    at = edges[edges < len(data)]
    starts[at] = inside[1:-1][at]
    at = edges[edges > 0] - 1
    ends[at] = inside[1:-1][at]
    return Spans(data, np.flatnonzero(starts), np.flatnonzero(ends) + 1, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """The parts of each text between line feeds; an empty text has none."""
    breaks = np.flatnonzero(data == 10)
    filled = offsets[:-1][np.diff(offsets) > 0]
    # A line feed that ends a text leaves an empty last line, which no rule here counts.
    starts = np.union1d(filled, breaks + 1)
    starts = starts[starts < len(data)]
    text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
    line_ends = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    return Spans(data, starts, np.minimum(line_ends, text_ends), offsets)


def windows(found: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each run of ``size`` words, by position.

    A text with fewer words has its whole sequence as one run.
    """
    n = len(found.hashes)
    end = found.first[1:][found.text] if n else np.zeros(0, np.int64)
    at = np.arange(n)
    own = (at + size <= end) | ((at == found.first[:-1][found.text]) if n else False)
    at, end = at[own], end[own]
    total = np.zeros(len(at), np.uint64)
    padded = np.append(found.hashes, np.zeros(size, np.uint64))
    for k in range(size):
        total = mix(total + np.where(at + k < end, padded[at + k], np.uint64(0)))
    return total, found.text[own]
