import hashlib
import os
import random
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from limnoflow.llm.byte_bpe import LONG_PIECE, ByteBpe, digest_round_trip, encode_texts
from limnoflow.llm.sequence_packing import pack_documents, pack_lengths
from limnoflow.llm.token_archive import archive_report, compress
from limnoflow.llm.token_counts import count_tokens
from limnoflow.llm.tokenizer_files import SPLIT_PATTERN, BareWordEncoder, read_ranks, tokenizer_file
from tests.conftest import data_dir
from tests.llm.rows import no_documents, odd_documents, words


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    noise = ["".join(draw.choice(" \n\t\x85\x1c\x1d\x1e\x1fab'sé1.,  ") for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts = ["it's  fine 're", "漢字のテキスト", "x" * 3000, "say <|endoftext|> or <|startoftext|> here", "a \x1cword word\x1f b.\x1d",
             "ড়, য়. क़, শড়, הדוּ, İ, aİ. é, e\u0301,", words(3000, 2), *noise]
    real = [r["text"] for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]
    return odd_documents(spark, [*texts, *real]).cache()


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def by_id(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, r))


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_tokens_equal_the_library(docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    want = []
    for doc_id, text in texts_of(docs):
        ids = own.encode_ordinary(text)
        want.append((doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest(text.encode())))
    assert by_id(digest_round_trip(docs, ranks).collect()) == by_id(want)
    assert [len(r["ids"]) for r in encode_texts(docs, ranks).collect()] == [r[1] for r in want]


def test_long_words_equal_the_library():
    ranks, draw = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), random.Random(6)
    own, bpe = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), ByteBpe(ranks)
    letters = ["a", "ab", "aehinst", "etaoinETAOIN", "abcdefghijklmnopqrstuvwxyz", "éüaß", "漢字文"]
    long = ["".join(draw.choices(some, k=n)) for some in letters for n in (LONG_PIECE - 1, LONG_PIECE, LONG_PIECE + 1, 40_000)]
    assert bpe.pieces([w.encode() for w in long]) == [np.array(own.encode_ordinary(w), "<u4").tobytes() for w in long]
    # merging equal pairs at once holds for words of any length
    short = {"".join(draw.choices(draw.choice(letters), k=draw.randint(1, 30))) for _ in range(3000)}
    short = [w for w in short if w.encode() not in ranks]
    assert [bpe.merge_long(w.encode()).tolist() for w in short] == [own.encode_ordinary(w) for w in short]


def test_packing_places_every_id_once(docs):
    tokenizer = library("byte_bpe_50k.json")
    want = sorted(((d is not None, d), [*tokenizer.encode(t, add_special_tokens=False).ids, 0]) for d, t in texts_of(docs) if d != 0)
    rows = pack_documents(docs.where("doc_id is null or doc_id != 0"), tokenizer_file("byte_bpe_50k.json")).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault((r["doc_id"] is not None, r["doc_id"]), []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert len(pieces) == len(want)
    for name, ids in want:
        at = 0
        for r in sorted(pieces[name], key=lambda r: r["start"]):
            part = np.array(ids[at : at + r["length"]], "<u4")
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), crc32(part))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_packing_wastes_less_than_one_sequence_and_balances_cost():
    draw = random.Random(6)
    lengths = [draw.choice([1, 5, 90, 600, 1023, 1024, 1025, 5000]) for _ in range(2000)]
    pieces = pack_lengths(lengths, 1024)
    assert len({s for *_, s, _ in pieces}) == -(-sum(lengths) // 1024) and sum(p[2] for p in pieces) == sum(lengths)


def test_archive_reads_back_every_document(docs, tmp_path):
    tokenizer = library("word_bpe_49k.json")
    ids = [(d, crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4")), len(tokenizer.encode(t, add_special_tokens=False).ids) + 1) for d, t in texts_of(docs)]
    rows = sorted(archive_report(docs, str(tmp_path), tokenizer_file("word_bpe_49k.json")).collect(), key=lambda r: r["start"])
    assert by_id((r["doc_id"], r["ids_crc32"], r["n_tokens"]) for r in rows) == by_id(ids)
    at = 0
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert order == sorted(order)


def test_plain_words_are_encoded_together_and_once():
    encoder, slow = BareWordEncoder(tokenizer_file("word_bpe_49k.json")), []
    any_word = encoder.any_word
    encoder.any_word = lambda words: slow.extend(words) or any_word(words)
    texts = ["The café, the\tCAFE. Straße straße", "", "the end.\n\nThe End, 42 x2. É! İ. J̌. 'tis it's, <|endoftext|>."]
    ids, starts = encoder.texts(pa.array(texts))
    want = [library("word_bpe_49k.json").encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in pairwise(starts)] == want
    assert not {"the", "café", "cafe", "straße", "end"} & set(slow)
    known = len(encoder.known)
    assert encoder.texts(pa.array(["THE end, the. cafe."]))[0].tolist() == library("word_bpe_49k.json").encode("THE end, the. cafe.").ids
    assert len(encoder.known) == known


def test_words_encode_alike_after_forgetting():
    content, draw = tokenizer_file("word_bpe_49k.json"), random.Random(8)
    small, one = BareWordEncoder(content, limit=50), library("word_bpe_49k.json")
    letters = "abzABZ019.,'!$|<>_-éÉßŉİıǰǅ×÷়̌́ড漢אּΣς \t\n\v\f\r\x1c\x1f\x85\xa0 　​"
    for _ in range(40):
        texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(50)]
        ids, starts = small.texts(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(starts)] == [one.encode(t, add_special_tokens=False).ids for t in texts]


def test_no_frequent_pair_is_left():
    draw = np.random.default_rng(3)
    for letters, least in ((2, 3), (5, 4), (60, 8)):
        symbols = compress(draw.integers(0, letters, 20_000), least).symbols.tolist()
        assert max(Counter(pairwise(symbols)).values(), default=0) < least


def test_grammar_round_trip_and_random_access():
    draw = np.random.default_rng(1)
    for ids in (np.zeros(0, int), np.array([5]), np.full(1001, 7), np.tile(draw.integers(0, 40, 60), 50), draw.integers(0, 9, 5000)):
        g = compress(ids, least=4)
        assert g.expand(g.symbols).tolist() == ids.tolist()
        for start, stop in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, len(ids) // 2 + 1)):
            assert g.read(start, stop).tolist() == ids[start:stop].tolist()
    assert len(compress(np.tile(np.arange(16), 200)).symbols) <= 200


def test_token_counts_and_cache(spark, docs, tmp_path):
    model, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "cache")
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = by_id((d, len(t.encode()), n := len(own.encode(t)), n > 4096) for d, t in texts_of(docs))
    assert by_id(count_tokens(docs, cache, model).collect()) == want
    entries = spark.read.parquet(cache).count()
    assert entries == len({t for _, t in texts_of(docs)})
    assert by_id(count_tokens(docs, cache, model).collect()) == want
    assert spark.read.parquet(cache).count() == entries


def test_no_documents(spark, tmp_path):
    none = no_documents(spark)
    assert digest_round_trip(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert archive_report(none, str(tmp_path), tokenizer_file("word_bpe_49k.json")).count() == 0
    assert count_tokens(none, str(tmp_path / "cache"), tokenizer_file("piece_bpe_32k.model")).count() == 0
