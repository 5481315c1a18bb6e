"""Line-first cleaning: drop the lines that rules condemn, then documents that lose too much.

Lines go that are symbols in place of prose, navigation (bars, trails and menus of short lines that
end no sentence), or licence and site boilerplate.  A document goes when its lines that pass hold too small a share of its characters, or
when the document as a whole is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bridgescope.llm import words as W
from bridgescope.llm.tables import in_batches

# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

# Phrases, in lower case, that mark a short line as boilerplate.
BOILERPLATE = [
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "datenschutzerklärung",
    "licensed under",
    "mentions légales",
    "política de privacidad",
    "politique de confidentialité",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use of cookies",
]
BOILERPLATE_WORDS = 20

# So many lines in a row, each of so few words and none with punctuation at its end, are a menu.
MENU_LINES = 5
MENU_WORDS = 4

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_lines long, n_bad_lines long, kept_chars long, "
          "clean_text string")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
_END_OF_SENTENCE = np.zeros(256, bool)
_END_OF_SENTENCE[list(b".!?:;\"')]")] = True
# Signs between the parts of a trail such as "Home > Shop > Shoes", in UTF-8.
TRAIL_SIGNS = [" > ", " » ", " › ", " · ", " • "]


def _repeats(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs twice or more in its text, and whether it is not the first there."""
    keys = W.mix(keys + texts.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    later[order[1:][same]] = True
    return again, later


def _occurrences(raw: bytes, part: str) -> Iterator[int]:
    """Where a part occurs; the last byte of one may be the first of the next."""
    part = part.encode()
    at = raw.find(part)
    while at >= 0:
        yield at
        at = raw.find(part, at + len(part) - 1)


def _menus(data: np.ndarray, lines: W.Spans, ends: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Lines in runs of short lines without punctuation at their end; empty lines don't break a run.

    Characters of three bytes count as punctuation: they are that, or letters of scripts that may
    put no spaces between words.
    """
    filled = np.flatnonzero(n_words)
    last = data[ends[filled] - 1]
    wide = (last >= 0x80) & (data[np.maximum(ends[filled] - 2, 0)] & 0xC0 == 0x80)
    open_end = ~(_END_OF_SENTENCE[last] | (last == ord(",")) | wide)
    short = open_end & (n_words[filled] <= MENU_WORDS)
    new = np.append(True, (short[1:] != short[:-1]) | (np.diff(lines.text[filled]) > 0))[:len(filled)]
    run = np.cumsum(new) - 1
    found = np.zeros(len(n_words), bool)
    found[filled] = short & (np.bincount(run)[run] >= MENU_LINES)
    return found


def _bad_lines(data: np.ndarray, lines: W.Spans, ends: np.ndarray, n_words: np.ndarray,
               n_chars: np.ndarray, max_symbols: float) -> np.ndarray:
    """Lines that are symbols, navigation or boilerplate; a line without words is none of them.

    ``ends`` tells where the last word of each line ends.
    """
    count = lambda mask: np.diff(np.append(0, np.cumsum(mask))[np.stack([lines.starts, lines.ends])],
                                 axis=0)[0]
    line_at = lambda at: int(np.searchsorted(lines.starts, at, side="right")) - 1
    bars = count(data == ord("|"))
    bad = count(_SYMBOL[data]) > max_symbols * np.maximum(n_chars, 1)
    ended = _END_OF_SENTENCE[data[np.maximum(ends - 1, 0)]] if len(data) else np.zeros(0, bool)
    bad |= (bars >= 2) & (3 * bars >= n_words) | (bars > 0) & (n_words <= 12) & ~ended
    lower = W.LOWER[data].tobytes()
    signs = np.zeros(len(n_words), np.int64)
    for sign in TRAIL_SIGNS:
        for at in _occurrences(lower, sign):
            signs[line_at(at)] += 1
    bad |= (signs >= 2) & (n_words <= 4 * signs + 3) & ~ended
    bad |= _menus(data, lines, ends, n_words)
    for phrase in BOILERPLATE:
        for at in _occurrences(lower, phrase):
            line = line_at(at)
            if at + len(phrase.encode()) <= lines.ends[line] and n_words[line] <= BOILERPLATE_WORDS:
                bad[line] = True
    return bad & (n_words > 0)


def judge(texts: pa.Array, max_symbols: float = 0.5, min_kept: float = 0.3,
          with_text: bool = False) -> Iterator[dict[str, np.ndarray | list]]:
    """The columns of ``SCHEMA`` for successive slices of the texts."""
    for row, end, data, offsets in W.slices(texts):
        n, found, lines = end - row, W.words(data, offsets), W.lines(data, offsets)
        per_text = lambda mask, of: np.bincount(of[mask], minlength=n)
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        word_chars = chars[found.ends] - chars[found.starts]
        line_of = np.searchsorted(lines.starts, found.starts, side="right") - 1
        line_words = np.bincount(line_of, minlength=len(lines.starts))
        line_chars = np.bincount(line_of, word_chars, len(lines.starts)).astype(np.int64)

        filled = line_words > 0
        repeated = np.zeros(len(filled), bool)
        repeated[filled] = _repeats(lines.hashes[filled], lines.text[filled])[1]

        keys, texts_of = W.windows(found, 3)
        whole = found.counts[texts_of] >= 3
        starts = np.flatnonzero(np.arange(len(found.hashes)) + 3 <= found.first[1:][found.text])
        again = _repeats(keys[whole], texts_of[whole])[0]
        covered = np.zeros(len(found.hashes) + 2, bool)
        for k in range(3):
            covered[starts[again] + k] = True

        symbols = np.append(0, np.cumsum(_SYMBOL[data]))
        n_repeat = per_text(covered[:len(found.hashes)], found.text)
        failed = (found.counts < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * found.counts)
        line_ends = np.zeros(len(line_words), np.int64)
        line_ends[line_of] = found.ends  # the last word of a line comes last
        bad = _bad_lines(data, lines, line_ends, line_words, line_chars, max_symbols)
        total = np.bincount(lines.text, line_chars, n).astype(np.int64)
        left = np.bincount(lines.text[~bad], line_chars[~bad], n).astype(np.int64)
        out = {
            "n_words": found.counts, "word_chars": total,
            "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
            "n_dup_lines": per_text(repeated, lines.text), "n_repeat_words": n_repeat,
            "base_failed": failed, "kept": ~failed & (left >= min_kept * total),
            "n_lines": per_text(filled, lines.text), "n_bad_lines": per_text(bad, lines.text),
            "kept_chars": left,
        }
        if with_text:
            raw = data.tobytes()
            clean = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            for text in np.unique(lines.text[bad]):
                own = slice(lines.first[text], lines.first[text + 1])
                clean[text] = b"\n".join(raw[a:b] for a, b, x in zip(
                    lines.starts[own], lines.ends[own], bad[own]) if not x)
            out["clean_text"] = [x.decode() for x in clean]
        yield out


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_symbols: float = 0.5, min_kept: float = 0.3, with_text: bool = True) -> DataFrame:
    """One row per document: its counts, verdict and, on request, the text without condemned lines.

    ``max_symbols`` is the largest share of symbols among a line's characters, ``min_kept`` the least
    share of a document's characters that must be left.  A null or empty text has no words and is
    not kept.  Repeated ids give a row each.  Other columns are ignored.
    """
    schema = SCHEMA if with_text else SCHEMA.rpartition(",")[0]
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found in judge(batch.column(1), max_symbols, min_kept, with_text):
                n = len(found["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), *(pa.array(found[x]) for x in names)],
                    [id_col, *names])
                row += n

    id_type = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col)).mapInArrow(run, f"`{id_col}` {id_type}, {schema}")


def keep_clean(docs: DataFrame, text_col: str = "text", max_symbols: float = 0.5,
               min_kept: float = 0.3) -> DataFrame:
    """The documents that pass, with all their columns and without the condemned lines.

    A null or empty text has no words, so its document goes.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found in judge(batch.column(names.index(text_col)), max_symbols, min_kept, True):
                kept, n = found["kept"], len(found["kept"])
                columns = [c.slice(row, n) for c in batch.columns]
                columns[names.index(text_col)] = pa.array(found["clean_text"], batch.column(
                    names.index(text_col)).type)
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept))
                row += n

    return in_batches(docs).mapInArrow(run, docs.schema)
