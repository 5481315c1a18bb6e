"""Token counts that follow edits without encoding a whole text again.

Each text has a segment tree: its leaves are runs of words cut where a pre-token must start, with
their characters and tokens; inner nodes hold sums.  An edit encodes the leaves that it touches and
as much around them as pre-tokens can depend on, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from bridgescope.llm import tokens as T
from bridgescope.llm.tables import in_batches

LEAF_WORDS = 32
_CUT = re.compile(r" (?=\S)")
# Phone, card and account numbers and network addresses: nine characters or more of digits.
_NUMBER = re.compile(r"\+?\d[\d ().-]{7,}\d")

Edit = tuple[int, int, str]  # from, to, and what comes instead


class CountTree:
    """Token counts of the parts of one text; ``sums[1]`` is the count of the whole."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.text, self.count = text, count
        cuts = [m.start() for m in _CUT.finditer(text)][LEAF_WORDS - 1::LEAF_WORDS]
        self.bounds = [0, *(c for c in cuts if c), len(text)]
        leaves = [count(text[a:b]) for a, b in zip(self.bounds, self.bounds[1:])]
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.sums = [0] * self.width + leaves + [0] * (self.width - len(leaves))
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, tokens: int) -> None:
        node, change = leaf + self.width, tokens - self.sums[leaf + self.width]
        while node and change:
            self.sums[node] += change
            node //= 2

    def apply(self, edits: list[Edit]) -> int:
        """Bring the counts up to date with edits of the text; returns the characters encoded.

        Edits are in order and apart from each other, with positions in the text before all of them.
        """
        encoded, k, texts, bounds, shift, done = 0, 0, [], [], 0, 0
        while k < len(edits):
            first, end = self._touched(edits[k])
            parts, at = [], self.bounds[first]
            while k < len(edits) and edits[k][0] <= self.bounds[end] + 1:
                end = max(end, self._touched(edits[k])[1])
                parts += [self.text[at:edits[k][0]], edits[k][2]]
                at = edits[k][1]
                k += 1
            changed = "".join([*parts, self.text[at:self.bounds[end]]])
            encoded += len(changed)
            self._set(first, self.count(changed))
            for leaf in range(first + 1, end):
                self._set(leaf, 0)  # its characters are now in the first leaf
            texts += [self.text[self.bounds[done]:self.bounds[first]], changed]
            bounds += [b + shift for b in self.bounds[done:first + 1]]
            shift += len(changed) - (self.bounds[end] - self.bounds[first])
            bounds += [self.bounds[end] + shift] * (end - first - 1)
            done = end
        self.text = "".join([*texts, self.text[self.bounds[done]:]])
        self.bounds = bounds + [b + shift for b in self.bounds[done:]]
        return encoded

    def _touched(self, edit: Edit) -> tuple[int, int]:
        """First leaf and end leaf whose outer cuts, a space and the character after it, stay."""
        first, end = 0, len(self.bounds) - 1
        low, high = 0, len(self.bounds) - 1
        while low < high:  # last leaf that starts at least two characters before the edit
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.bounds[middle] + 1 < edit[0] else (low, middle - 1)
        first = min(low, len(self.bounds) - 2)
        low, high = first + 1, end
        while low < high:  # first cut at or after the end of the edit
            middle = (low + high) // 2
            low, high = (low, middle) if self.bounds[middle] >= edit[1] else (middle + 1, high)
        return first, low


def mask_numbers_and_repeats(text: str) -> list[Edit]:
    """Edits that replace long numbers by ``<number>`` and delete lines equal to an earlier one."""
    edits, seen, at = [], set(), 0
    for line in text.split("\n"):
        if line in seen and line.strip():
            edits.append((at - 1, at + len(line), ""))
        else:
            edits += [(at + m.start(), at + m.end(), "<number>") for m in _NUMBER.finditer(line)]
            seen.add(line)
        at += len(line) + 1
    return edits


def count_edited(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 find_edits: Callable[[str], list[Edit]] = mask_numbers_and_repeats) -> DataFrame:
    """Per document: tokens before and after its edits, their number and the characters encoded again.

    A null or empty text has no tokens.  Repeated ids give a row each.  Other columns are ignored.
    """
    ranks = T.share_ranks(docs.sparkSession, ranks_path)
    names = ["n_tokens", "edited_tokens", "n_edits", "n_chars", "encoded_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = T.encoder(ranks).encode
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                tree, edits = CountTree(text, lambda part: len(encode(part)) // 2), find_edits(text)
                before = tree.total
                encoded = tree.apply(edits)
                rows.append((before, tree.total, len(edits), len(text), encoded))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *names])

    id_type = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col)).mapInArrow(
        run, f"`{id_col}` {id_type}, " + ", ".join(f"{x} long" for x in names))
