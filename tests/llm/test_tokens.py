"""Token counts, packing and BPE against the tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from bridgescope.llm import byte_bpe, packing, token_counts, tokens


def test_counts_follow_edits(tokenizers, documents, odd_documents):
    encoder = tokens.WordEncoder(tokens.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")))
    count, whole = lambda t: len(encoder.encode(t)) // 2, lambda t: len(encoder.encoding.encode_ordinary(t))
    pick = random.Random(1)
    for row in [*documents.limit(200).collect(), *odd_documents.collect()]:
        text = row.text or ""
        tree = token_counts.CountTree(text, count)
        for _ in range(3):
            at = sorted({pick.randint(0, len(text)) for _ in range(6)})
            edits = [(a, b, pick.choice(["", " ", "\n", " ab", "ab ", "é1", "x  y"]))
                     for a, b in zip(at[::3], at[1::3])]
            tree.apply(edits)
            for a, b, new in reversed(edits):
                text = text[:a] + new + text[b:]
            assert tree.text == text and tree.total == whole(text)


def test_pieces_cover_every_document_once(tokenizers, documents, odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = documents.select("doc_id", "text").union(
        odd_documents.filter("doc_id <> 11").selectExpr("doc_id + 1000000", "text"))
    pieces = packing.pack_documents(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).toPandas()
    own = {k: rows.sort_values("start") for k, rows in pieces.groupby("doc_id")}
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        ids, at = np.array(ids, "<u4"), 0
        for piece in own[row.doc_id].itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    filled = pieces.groupby("sequence_id").length
    assert (filled.cumsum() - pieces.length == pieces.offset).all()
    assert filled.sum().max() <= packing.WINDOW and (filled.sum() < packing.WINDOW).sum() <= 2


def test_long_documents_are_found_by_all_their_tokens():
    # Made-up ids: the first text is like the second one except in what follows its last full window.
    like, other = np.arange(100, 150, dtype=np.uint16), np.arange(300, 350, dtype=np.uint16)
    index = packing.Index([np.append(like, 7), like, np.append(other, 7)], np.ones(packing.VOCABULARY), 50)
    assert index.scores(0)[1] > index.scores(0)[2] > 0


def test_similar_documents_meet_in_a_large_corpus(spark, tokenizers):
    # Made-up texts: pairs that share most of their words, and far more of them than a shard holds.
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(4000)]
    rows = []
    for pair in range(3000):
        own = pick.choices(words, k=30)
        rows += [(2 * pair + k, " ".join(own + pick.choices(words, k=3))) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    pieces = packing.pack_documents(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).toPandas()
    assert pieces.groupby("doc_id").length.sum().eq(pieces.groupby("doc_id").doc_tokens.first()).all()
    shard = pieces.groupby("doc_id").sequence_id.first().to_numpy() >> 32
    assert len(set(shard)) > 4
    assert (shard[::2] == shard[1::2]).mean() > 0.6  # by chance it would be one in six


def test_folded_merges_and_round_trip(spark, tokenizers, documents, odd_documents):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    ranks = tokens.read_ranks(path)
    encode = tokens.WordEncoder(ranks).encoding.encode_ordinary
    words = spark.createDataFrame([(w,) for w in [" the", " Grüße,", "don't", "a1 b", "", " ünïcödé…", "日本語"]],
                                  "word string")
    for r in byte_bpe.encode_words(words, ranks).collect():
        assert list(r.ids) == encode(r.word) and bytes(r.bytes) == r.word.encode()
    docs = documents.select("doc_id", "text").union(odd_documents.filter("doc_id <> 11").selectExpr("-doc_id", "text"))
    found = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encode_and_decode(docs, path).collect()}
    for r in docs.collect():
        ids = encode(r.text or "")
        digest = lambda raw: hashlib.sha256(raw).hexdigest()
        assert found[r.doc_id] == (len(ids), digest(",".join(map(str, ids)).encode()),
                                   digest((r.text or "").encode()))


def test_every_word_is_folded(spark, tokenizers, monkeypatch):
    # Made-up texts: first words, doubled white space, a long word and one that occurs once.
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    texts = ["alpha beta  beta", "gamma\n beta " + "longword" * 20, "beta, delta's", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folded, encode_words = [], byte_bpe.encode_words

    def encode(words, ranks):
        folded.extend(r.word for r in words.collect() if r.word is not None)
        return encode_words(words, ranks)

    monkeypatch.setattr(byte_bpe, "encode_words", encode)
    assert byte_bpe.encode_and_decode(docs, path).count() == len(texts)
    assert sorted(folded) == sorted({w for text in texts for w in regex.findall(tokens.SPLIT, text or "")})
    assert byte_bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_merges_follow_any_ranks():
    # Made-up vocabularies: tokens that no merges lead to, and pairs that rank before their parts.
    pick = random.Random(5)
    for letters in ["ab", "abc", "abcd"] * 15:
        made = {"".join(pick.choices(letters, k=pick.randint(2, 5))).encode() for _ in range(40)}
        tokens_ = [*(bytes([k]) for k in range(256)), *made]
        pick.shuffle(tokens_)
        ranks = {token: 2 * k for k, token in enumerate(tokens_)}
        encode = tiktoken.Encoding("made up", pat_str=tokens.SPLIT, mergeable_ranks=ranks,
                                   special_tokens={}).encode_ordinary
        words = ["".join(pick.choices(letters, k=pick.choice([1, 3, 5, 9, 30, 700]))) for _ in range(60)]
        words += [letters[0] * 50, *(token.decode() for token in made), "", None]
        ids, raw = byte_bpe.Merges(ranks).encode(pa.array(words))
        assert ids.to_pylist() == [None if w is None else encode(w) for w in words]
        assert raw.to_pylist() == [None if w is None else w.encode() for w in words]
