"""Cross-entropy difference of documents between a target and a background language model.

Both are bigram models over the same words, with the same smoothing.
Documents that read like the target get low scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoflow.llm.texts import slices, whole_text

#: Text whose words are counted together before they are sent on.
COUNTED_BYTES = 16_000_000
#: Share of the shorter n-gram in a chance, and how many equally likely words stand below the counted ones.  Both are the
#: same for corpora of any size, so words that neither model knows don't speak for the smaller one.
SHARE, VOCABULARY = 0.3, 1 << 20
#: Text whose n-grams one group adds up.  The n-grams are dealt to as many groups as the corpus needs.
ADDED_BYTES = 4_000_000
COUNTS_SCHEMA = "slice long, share long, n int, grams binary, target binary, other binary, words binary, docs binary"


def pack(docs: pa.RecordBatch) -> bytes:
    """The rows as one compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(docs)
    return sink.getvalue().to_pybytes()


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte place by byte place."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack_numbers(packed: bytes, n: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, n).T).view("<u8").ravel()


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each distinct word, the word at each place as its number from 1, and the number of words of each text.

    A word is a run of letters and digits in any case.  Every other character
    but white space, and every Chinese or Japanese one, is a word of its own.
    Frequent words have the smaller numbers; words about as frequent are
    ordered by hash, so that numbers and hashes pack well.
    """
    apart = pc.replace_substring_regex(pc.utf8_lower(texts), r"([^\pL\pM\pN\s]|[\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 ")
    parts = pc.utf8_split_whitespace(apart)
    words = parts.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    coded = words.filter(pa.array(real)).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    codes = coded.indices.to_numpy()
    order = np.lexsort((hashes, -np.frexp(np.bincount(codes, minlength=len(hashes)))[1]))
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(1, len(order) + 1)
    return hashes[order], number[codes], np.bincount(owner[real], minlength=len(texts))


def bigrams(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours, the pair that ends at each place, and the word before each place; 0 stands before a text."""
    before = np.concatenate([[0], codes[:-1]])[: len(codes)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    pairs, at = np.unique(before << 32 | codes, return_inverse=True)
    return pairs, at, before


def gram_hashes(hashes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """64 bits for the start of a text, every word, every pair, and all words together, in this order."""
    named = np.concatenate([np.array([1], np.uint64), hashes])
    both = named[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + named[pairs & 0xFFFFFFFF]
    return np.concatenate([named, both, np.array([2], np.uint64)])


def side_counts(inside: np.ndarray, codes: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Counts of a slice's n-grams, in the order of ``gram_hashes``, in the target's texts and in the others."""
    side, sides = np.repeat(inside, sizes), []
    for own, of_texts in ((side, inside), (~side, ~inside)):
        n = np.bincount(codes[own], minlength=codes.max(initial=0) + 1)
        n[0] = (of_texts & (sizes > 0)).sum()
        sides.append(np.concatenate([n, np.bincount(at[own], minlength=len(pairs)), [own.sum()]]))
    return sides


def count_slices(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """How often the target's texts and the others of each slice hold each word and pair, and one row with the texts' words.

    The n-grams of a slice are ordered by hash and cut into one row for each
    of the ``shares`` equal ranges of hashes.
    """
    name = TaskContext.get().partitionId() << 32
    for batch in batches:
        first = 0
        for texts in slices(batch.column(2), COUNTED_BYTES):
            hashes, codes, sizes = word_codes(texts)
            wanted = batch.column(1).slice(first, len(texts))
            pairs, at, _ = bigrams(codes, sizes)
            sides = side_counts(wanted.to_numpy(zero_copy_only=False), codes, sizes, pairs, at)
            docs = pack(pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), wanted, pa.array(sizes)], ["doc_id", "wanted", "size"]))
            grams = gram_hashes(hashes, pairs)
            order = np.argsort(grams)
            grams, (target, other) = grams[order], (n[order] for n in sides)
            dealt, starts = np.unique((grams >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32), return_index=True)
            # the row with the texts is a group of its own
            rows = [(name, -1 - name, len(hashes), pack_numbers(np.diff(hashes, prepend=np.uint64(0))), None, None, pack_numbers(codes), docs)]
            for share, a, b in zip(dealt.tolist(), starts, [*starts[1:], len(grams)], strict=True):
                steps = np.diff(grams[a:b], prepend=np.uint64(0))
                rows.append((name, share, b - a, pack_numbers(steps), pack_numbers(target[a:b]), pack_numbers(other[a:b]), None, None))
            kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 5]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "share", "n", "grams", "target", "other", "words", "docs"])
            first, name = first + len(texts), name + 1


def add_up(table: pa.Table) -> pa.Table:
    """Replace the counts of each slice by those of all other slices, for one range of hashes."""
    if table["docs"][0].is_valid:
        return table
    sizes = table["n"].to_numpy()
    unpack = lambda name: [unpack_numbers(x.as_py(), n) for x, n in zip(table[name], sizes, strict=True)]
    _, at = np.unique(np.concatenate([np.cumsum(steps) for steps in unpack("grams")]), return_inverse=True)
    ends, totals = np.cumsum(sizes)[:-1], {}
    for name in ("target", "other"):
        summed = np.zeros(at.max() + 1, np.uint64)
        own = np.concatenate(unpack(name))
        np.add.at(summed, at, own)
        totals[name] = pa.array(map(pack_numbers, np.split(summed[at] - own, ends)), pa.binary())
    none = pa.nulls(len(table), pa.binary())
    return pa.table({"slice": table["slice"], "share": table["share"], "n": table["n"], "grams": none, **totals, "words": none, "docs": none})


def own_counts(owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How often the text of each place holds the code that stands there."""
    _, at, n = np.unique(owner << 32 | codes, return_inverse=True, return_counts=True)
    return n[at]


def score_slice(table: pa.Table) -> pa.Table:
    """Scores of one slice's texts from its own and all other slices' counts of its words and pairs.

    A text is left out of the model that counts it.
    """
    texts, *shares = table.sort_by("share").to_pylist()
    docs = pa.ipc.open_stream(texts["docs"]).read_next_batch()
    sizes, wanted = docs["size"].to_numpy(), docs["wanted"].to_numpy(zero_copy_only=False)
    codes = unpack_numbers(texts["words"], sizes.sum()).astype(np.int64)
    pairs, at, before = bigrams(codes, sizes)
    owner, starts = np.repeat(np.arange(len(sizes)), sizes), before == 0
    own_word, own_pair = own_counts(owner, codes), own_counts(owner, at)
    own_before = np.where(starts, 1, np.concatenate([[0], own_word[:-1]])[: len(codes)])
    order = np.argsort(gram_hashes(np.cumsum(unpack_numbers(texts["grams"], texts["n"])), pairs))
    losses = []
    for name, inside, counts in zip(("target", "other"), (wanted, ~wanted), side_counts(wanted, codes, sizes, pairs, at), strict=True):
        counts[order] += np.concatenate([unpack_numbers(x[name], x["n"]) for x in shares]).astype(np.int64)
        left_out, total = inside[owner], counts[-1] - sizes * inside
        one = (1 - SHARE) * (counts[codes] - own_word * left_out) / np.maximum(total[owner], 1) + SHARE / VOCABULARY
        pair = counts[len(order) - 1 - len(pairs) + at] - own_pair * left_out
        known = counts[before] - own_before * left_out
        losses.append(-np.log((1 - SHARE) * pair / np.maximum(known, 1) + SHARE * one))
    score = np.bincount(owner, losses[0] - losses[1], len(sizes)) / np.maximum(sizes, 1)
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": sizes, "score": score})


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_tokens and score: mean loss per word under the target model minus that under the background model.

    ``target`` has the doc_id of documents like those wanted.  Its model counts
    all of them, the background model counts all other documents.  The counts
    are a table that grows with the corpus, dealt by hash to more groups the
    larger the corpus is: every slice of documents sends its words and pairs
    there and gets back the counts of just these.  A document
    is scored without its own counts.  Null and blank texts have no words and
    score 0.  With no target document, the target model knows no word.
    """
    wanted = target.select(F.col("doc_id").alias("_wanted")).where("_wanted is not null").distinct()
    # the target grows with the corpus, so it is never broadcast
    marked = docs.select("doc_id", whole_text().alias("text")).join(wanted.hint("merge"), F.col("doc_id") == F.col("_wanted"), "left")
    rows = marked.select(F.col("doc_id").cast("long"), F.col("_wanted").isNotNull().alias("wanted"), "text")
    size = docs.agg(F.sum(F.octet_length(whole_text()))).first()[0] or 0
    counts = rows.mapInArrow(lambda b: count_slices(b, 1 + size // ADDED_BYTES), COUNTS_SCHEMA).groupBy("share").applyInArrow(add_up, COUNTS_SCHEMA)
    return counts.groupBy("slice").applyInArrow(score_slice, "doc_id long, n_tokens long, score double")
