"""Byte-level BPE as ranked merges over the bytes of the distinct words of a corpus.

Every distinct word is merged once, together with the others of its batch.  To bring the ids back
without a row for each occurrence, documents travel in bundles: a bundle numbers its words, asks for
each of them once, and meets the answers when its documents are written out as ids and decoded.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from bridgescope.llm import tokens as T
from bridgescope.llm.tables import in_batches, keep

NONE = np.iinfo(np.int64).max  # of a pair that makes no token
# Characters of text in a bundle, unless one text alone is longer, and the parts that words are dealt to by
# checksum.  Neither number changes a result.
BUNDLE_CHARS = 32 << 20
PARTS = 256
DOCUMENTS = -1  # the part of a bundle's documents
# In place of a piece's number: the next one of those that occur once, and a number that takes more than a byte.
ONCE, OTHER = 254, 255
PIECES = 1 << 16  # that are cut into words at a time

_matches = regex.compile(T.SPLIT).findall
# A space before anything but white space always starts a match.
_cut = re.compile(r" (?=\S)").split


class Merges:
    """The ranks as arrays, by which all words of a batch are merged at the same time.

    Tokens are numbered by rank here; a pair of tokens has the number of the token that it makes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.__getitem__)
        number = {token: k for k, token in enumerate(tokens)}
        pairs = sorted((number[token[:k]] << 32 | number[token[k:]], own) for token, own in number.items()
                       for k in range(1, len(token)) if token[:k] in number and token[k:] in number)
        self.pairs, self.made = np.array([*pairs, (NONE, NONE)], np.int64).T.copy()
        self.letters = np.array([number[bytes([k])] for k in range(256)], np.int64)
        self.tokens, self.ranks = pa.array(tokens, pa.large_binary()), np.array([ranks[t] for t in tokens], np.int32)

    def _make(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.made[at], NONE)

    def _next(self, tokens: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the tokens at these places make with the next one of their word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        return np.where((after > at) & (word[after] == word[at]), self._make(tokens[at], tokens[after]), NONE)

    def _in_turn(self, tokens: np.ndarray, word: np.ndarray, at: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Those of the equal pairs of each word that can be merged at once, as if one by one from the left."""
        n = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, n, 0))
        keep = (n - run) % 2 == 0  # the others overlap the one before
        at, made = at[keep], made[keep]
        own = word[at]
        first = np.diff(own, prepend=-1) > 0
        if first.all():
            return at
        # A new token may at once make a pair of lower rank with a neighbour, which then comes before the rest.
        after, before = np.minimum(at + 2, len(tokens) - 1), np.maximum(at - 1, 0)
        left = np.where(~first & (np.diff(at, prepend=-3) == 2), made, tokens[before])
        sooner = (((after == at + 2) & (word[after] == own) & (self._make(made, tokens[after]) < made))
                  | ((before < at) & (word[before] == own) & (self._make(left, made) < made)))
        return at[first | ~np.isin(own, own[sooner])]

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, and how many each has.

        A word that is a token stays whole.  In others the adjacent pair of lowest rank is merged, the
        leftmost first, until none has a rank.
        """
        words = words.cast(pa.large_binary())
        whole = pc.index_in(words, self.tokens)
        known = whole.is_valid().to_numpy(zero_copy_only=False)
        done = [(whole.drop_null().to_numpy().astype(np.int64), np.flatnonzero(known))]
        others = words.filter(whole.is_null())
        sizes = pc.binary_length(others).to_numpy()
        word = np.repeat(np.flatnonzero(~known), sizes)
        tokens = self.letters[np.frombuffer(b"".join(others.to_pylist()), np.uint8)]
        made = self._next(tokens, word, np.arange(len(tokens)))
        while len(tokens):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(made, first), np.diff(first, append=len(word)))
            ready = least == NONE
            if ready.any():
                done.append((tokens[ready], word[ready]))
                tokens, word, made, least = (x[~ready] for x in (tokens, word, made, least))
            at = np.flatnonzero(made == least)
            if not len(at):
                break
            at = self._in_turn(tokens, word, at, least[at])
            tokens[at] = least[at]
            stay = np.ones(len(tokens), bool)
            stay[at + 1] = False
            tokens, word, made = tokens[stay], word[stay], made[stay]
            at = at - np.arange(len(at))
            for places in (at, at[at > 0] - 1):
                made[places] = self._next(tokens, word, places)
        tokens, word = map(np.concatenate, zip(*done))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of each text, and the bytes that they decode to."""
        found = [_matches(text or "") for text in texts.to_pylist()]
        tokens, counts = self.merge(pa.array(chain.from_iterable(found), pa.large_string()))
        ends = pa.array(_ends(counts)[_ends(np.array([len(x) for x in found], np.int64))], pa.int32())
        ids, raw = [pa.ListArray.from_arrays(ends, values, mask=texts.is_null())
                    for values in (pa.array(self.ranks[tokens]), self.tokens.take(pa.array(tokens)).cast(pa.binary()))]
        return ids, pc.binary_join(raw, b"")


def encode_words(words: DataFrame, ranks: dict[bytes, int], word_col: str = "word") -> DataFrame:
    """Add ``ids`` and ``bytes``, what these decode to, to a table of distinct words.

    A word may hold several matches of the split pattern; each is merged alone.  The result of an
    empty word is empty, that of a null word null.  Rows keep their order.
    """
    shared = words.sparkSession.sparkContext.broadcast(Merges(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *shared.value.encode(batch.column(word_col))],
                                             [*batch.schema.names, "ids", "bytes"])

    return words.mapInArrow(run, StructType([
        *words.schema, StructField("ids", ArrayType(IntegerType())), StructField("bytes", BinaryType())]))


def _packed(**arrays: np.ndarray | pa.Array) -> bytes:
    """Arrays of any lengths, compressed; numpy's by the first bytes of all numbers, the second ones and so on."""
    columns, types = {}, {}
    for name, values in arrays.items():
        if isinstance(values, np.ndarray):
            types[name] = values.dtype.str
            values = pa.array(values.view(np.uint8).reshape(-1, values.itemsize).T.ravel())
        columns[name] = pa.LargeListArray.from_arrays([0, len(values)], values)
    table, sink = pa.table(columns).replace_schema_metadata(types), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(raw: pa.BinaryScalar) -> list[np.ndarray | pa.Array]:
    table = pa.ipc.open_stream(raw.as_buffer()).read_all()
    types, found = table.schema.metadata or {}, []
    for name in table.column_names:
        values = table.column(name).chunk(0).values
        if kind := types.get(name.encode()):
            kind = np.dtype(kind.decode())
            values = np.ascontiguousarray(values.to_numpy().reshape(kind.itemsize, -1).T).view(kind).ravel()
        found.append(values)
    return found


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _packed_words(words: pa.StringArray) -> bytes:
    """Words that were just taken from others, so that their buffer holds nothing else."""
    sizes = np.diff(np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1])
    return _packed(sizes=sizes, text=np.frombuffer(words.buffers()[2], np.uint8)[:sizes.sum()])


def _unpacked_words(raw: pa.BinaryScalar) -> pa.StringArray:
    sizes, text = _unpacked(raw)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(_ends(sizes).astype(np.int32)), pa.py_buffer(text))


def _joined(values: pa.Array, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings, each of which joins so many of the values at these places."""
    return pc.binary_join(pa.LargeListArray.from_arrays(_ends(sizes), values.take(pa.array(at))),
                          pa.scalar(b"", pa.large_binary()))


def _numbered(lists: Iterable[list[str]]) -> tuple[pa.StringArray, np.ndarray]:
    """The distinct strings of all lists in the order of their first use, and the number of each string."""
    chunks = [pa.array(x, pa.string()).dictionary_encode() for x in chain([[]], lists)]
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    return chunks[0].dictionary, np.concatenate([x.indices.to_numpy() for x in chunks])


class Bundle:
    """Documents as numbers of their pieces, cut at spaces, and the words that each piece consists of."""

    def __init__(self):
        self.ids, self.lengths, self.chars = [], [], 0
        self.firsts, self.others = [], []  # pieces that start a text, and those after a space

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        self.ids.append(ids)
        firsts, others = [], []
        for text in texts.to_pylist():
            first, *rest = _cut(text or "")
            firsts.append(first)
            others += rest
            self.lengths.append(len(rest) + 1)
            self.chars += len(text or "")
        self.firsts.append(firsts)
        self.others.append(pa.array(others, pa.string()).dictionary_encode())

    def _pieces(self) -> tuple[pa.StringArray, np.ndarray]:
        """The distinct pieces, with the space before them, and the numbers of all."""
        firsts, first_numbers = _numbered(self.firsts)
        chunks = pa.chunked_array(self.others).unify_dictionaries().chunks
        others = pc.binary_join_element_wise("", chunks[0].dictionary, " ")
        numbers = np.empty(sum(self.lengths), np.int32)
        starts = np.zeros(len(numbers), bool)
        starts[_ends(np.array(self.lengths))[:-1]] = True
        numbers[starts] = first_numbers + len(others)
        numbers[~starts] = np.concatenate([x.indices.to_numpy() for x in chunks])
        self.firsts, self.others = [], []
        return pa.concat_arrays([others, firsts]), numbers

    def rows(self) -> Iterator[tuple[int, bytes]]:
        """(part, content): the words of each part, then the documents.  The bundle is used up."""
        pieces, numbers = self._pieces()
        # Frequent pieces get small numbers, which take less room, and those that occur once follow in their order.
        counts = np.bincount(numbers, minlength=len(pieces))
        once, often = counts[numbers] == 1, np.flatnonzero(counts > 1)
        order = np.concatenate([often[np.argsort(-counts[often], kind="stable")], numbers[once]])
        rank = np.empty(len(pieces), np.int32)
        rank[order] = np.arange(len(order))
        numbers = rank[numbers]
        common = np.where(once, ONCE, np.where(numbers < ONCE, numbers, OTHER)).astype(np.uint8)

        sizes = []

        def spell() -> Iterator[list[str]]:
            for k in range(0, len(order), PIECES):
                found = [[x] if x.lstrip(" ").isalpha() else _matches(x)
                         for x in pieces.take(pa.array(order[k:k + PIECES])).to_pylist()]
                sizes.extend(map(len, found))
                yield list(chain.from_iterable(found))

        own, spelled = _numbered(spell())
        new = np.diff(np.maximum.accumulate(spelled), prepend=-1) > 0
        part = np.fromiter((zlib.crc32(w) % PARTS for w in own.cast(pa.binary()).to_pylist()), np.uint8, len(own))
        by_part = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[by_part], np.arange(PARTS + 1))
        for k in np.flatnonzero(np.diff(ends)):
            yield int(k), _packed_words(own.take(pa.array(by_part[ends[k]:ends[k + 1]])))
        yield DOCUMENTS, _packed(
            ids=pa.chunked_array(self.ids).combine_chunks(), lengths=np.array(self.lengths, np.int32),
            common=common, others=numbers[common == OTHER], sizes=np.array(sizes, np.int32),
            words=np.where(new, 0, spelled + 1).astype(np.int32), part=part)


def bundle_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(bundle, part, content) of all documents and of the distinct words of each bundle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, bundle = TaskContext.get().partitionId() << 32, Bundle()

        def rows() -> Iterator[pa.RecordBatch]:
            for part, content in bundle.rows() if bundle.lengths else ():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([part], pa.int32()), pa.array([content])],
                    ["bundle", "part", "content"])
            pa.default_memory_pool().release_unused()  # workers wait for their next task with what they hold

        for batch in batches:
            bundle.add(batch.column(0), batch.column(1))
            if bundle.chars >= BUNDLE_CHARS:
                yield from rows()
                number, bundle = number + 1, Bundle()
        yield from rows()

    return in_batches(docs.select(id_col, text_col)).mapInArrow(run, "bundle long, part int, content binary")


def distinct_words(bundles: DataFrame) -> DataFrame:
    """The distinct words of all bundles, each in a row; a last row of each part says which bundle asked for which."""

    def run(asked: pa.Table) -> pa.Table:
        lists = [_unpacked_words(x) for x in asked.column("content")]
        found = pa.concat_arrays(lists).dictionary_encode()
        places = _packed(bundles=asked.column("bundle").to_numpy(), sizes=np.array([len(x) for x in lists]),
                         places=found.indices.to_numpy())
        n = len(found.dictionary)
        return pa.table({"word": pa.concat_arrays([found.dictionary, pa.nulls(1, pa.string())]),
                         "part": pa.repeat(asked.column("part")[0], n + 1),
                         "asked": pa.concat_arrays([pa.nulls(n, pa.binary()), pa.array([places])])})

    return bundles.filter(F.col("part") != DOCUMENTS).groupBy("part").applyInArrow(
        run, "word string, part int, asked binary")


def answer_bundles(encoded: DataFrame) -> DataFrame:
    """(bundle, part, content) with the ids of the words asked for, from rows in the order of ``distinct_words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            part, asked, ids = batch.columns
            start = 0
            for end in np.flatnonzero(asked.is_valid().to_numpy(zero_copy_only=False)):
                gathered.append(ids.slice(start, end - start))
                own, (bundles, sizes, places) = pa.concat_arrays(gathered), _unpacked(asked[end])
                for bundle, of in zip(bundles.tolist(), np.split(places, np.cumsum(sizes)[:-1])):
                    found = own.take(pa.array(of))
                    content = _packed(ids=found.flatten().to_numpy(), sizes=found.value_lengths().to_numpy())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bundle]), part.slice(end, 1), pa.array([content])], ["bundle", "part", "content"])
                gathered, start = [], end + 1
            gathered.append(ids.slice(start))

    return encoded.select("part", "asked", "ids").mapInArrow(run, "bundle long, part int, content binary")


def _digests(bundle: pa.Table, known: np.ndarray, *spelled: pa.Array) -> tuple[pa.Array, list[tuple]]:
    """Ids of a bundle's documents, and their numbers of tokens and digests.

    ``spelled`` are the known ids in decimal with a comma, and what they decode to.
    """
    documents, *answers = map(_unpacked, bundle.sort_by("part").column("content"))
    own, lengths, common, others, sizes, words, part = documents
    numbers = common.astype(np.int32)
    numbers[common == OTHER] = others
    numbers[common == ONCE] = np.arange(len(sizes) - (common == ONCE).sum(), len(sizes))
    words = words - 1
    words[words < 0] = np.arange(len(part))
    place = np.empty(len(part), np.int32)  # of each word among the answers, which come by part
    place[np.argsort(part, kind="stable")] = np.arange(len(part))
    ids = np.concatenate([np.zeros(0, np.int32), *[x for x, _ in answers]])
    counts = np.concatenate([np.zeros(0, np.int32), *[x for _, x in answers]])
    # What each piece is in decimal ids, and what its ids decode to.
    at = np.searchsorted(known, ids)
    decimals, decoded = [_joined(_joined(values, at, counts), place[words], sizes) for values in spelled]
    ends, rows = _ends(lengths).tolist(), []
    for a, b in zip(ends, ends[1:]):
        decimal, raw = [_joined(values, numbers[a:b], np.array([b - a]))[0].as_py() for values in (decimals, decoded)]
        rows.append((decimal.count(b","), hashlib.sha256(decimal[:-1]).hexdigest(),
                     hashlib.sha256(raw).hexdigest()))
    return own, rows


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids in decimal with commas, and of what they decode to.

    A null text is empty.  Repeated ids give a row each.  Other columns are ignored.
    """
    ranks = T.read_ranks(ranks_path)
    bundles = keep(bundle_documents(docs, id_col, text_col))
    answers = answer_bundles(encode_words(distinct_words(bundles), ranks))
    ids = sorted(ranks.values())
    shared = docs.sparkSession.sparkContext.broadcast((
        np.array(ids), pa.array([b"%d," % x for x in ids], pa.large_binary()),
        pa.array(sorted(ranks, key=ranks.__getitem__), pa.large_binary())))

    def run(bundle: pa.Table) -> pa.Table:
        own, rows = _digests(bundle, *shared.value)
        pa.default_memory_pool().release_unused()
        n_tokens, ids_sha256, decoded_sha256 = zip(*rows)
        return pa.table({id_col: own, "n_tokens": pa.array(n_tokens, pa.int64()), "ids_sha256": ids_sha256,
                         "decoded_sha256": decoded_sha256})

    id_type = docs.schema[id_col].dataType.simpleString()
    return bundles.filter(F.col("part") == DOCUMENTS).unionByName(answers).groupBy("bundle").applyInArrow(
        run, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
