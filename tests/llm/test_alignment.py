import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from limnoflow.llm import token_alignment
from limnoflow.llm.token_alignment import alignment_report
from limnoflow.llm.tokenizer_files import byte_letters, tokenizer_file
from tests.conftest import data_dir
from tests.llm.rows import no_documents, odd_documents, words

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plain_report(rows):
    """The same figures with the libraries themselves and plain loops."""
    one = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]))
    letters, documents, counts = byte_letters(), [], Counter()
    for doc_id, text in rows:
        groups = []
        if text:
            a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(f" {text}", add_special_tokens=False).ids]
            b = []
            for i in other.encode(text):
                piece = other.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if other.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
                end = lambda tokens: {sum(len(t) for _, t in tokens[: k + 1]): k + 1 for k in range(len(tokens))}
                ends_a, ends_b = end(a), end(b)
                at_a = at_b = 0
                for cut in sorted(ends_a.keys() & ends_b.keys()):
                    groups.append(([i for i, _ in a[at_a : ends_a[cut]]], [i for i, _ in b[at_b : ends_b[cut]]]))
                    at_a, at_b = ends_a[cut], ends_b[cut]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        documents.append((doc_id, groups, links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    out = []
    for doc_id, groups, links in documents:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
            sha256(written.encode()).hexdigest() if written else "",
        ))
    return out


@pytest.mark.parametrize("merged", [256, 1])
def test_alignment_equals_plain_loops(spark, tmp_path, monkeypatch, merged):
    monkeypatch.setattr(token_alignment, "MERGED", merged)
    monkeypatch.setattr(token_alignment, "RUN_BYTES", 20_000)
    draw = random.Random(8)
    noise = ["".join(draw.choice(" \n\t\r\x1c▁ab's1.=-,é漢  ") for _ in range(draw.randint(0, 60))) for _ in range(200)]
    texts = ["say <|endoftext|> or <s> here", "=" * 701, "漢字のテキスト", "x▁y", " two", "two  ", "a\x00b", words(500, 3), words(500, 3), *noise]
    real = [r["text"] for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(60).collect()]
    docs = odd_documents(spark, [*texts, *real])
    want = plain_report([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    found = alignment_report(docs, str(tmp_path), *map(tokenizer_file, FILES)).collect()
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[0] is not None, r))
    assert order(found) == order(want)


def test_no_documents(spark, tmp_path):
    assert alignment_report(no_documents(spark), str(tmp_path), *map(tokenizer_file, FILES)).count() == 0
