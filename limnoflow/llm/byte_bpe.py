"""Byte-level BPE encoding and decoding on padded numpy matrices.

Pieces of similar length share a matrix of token ids.  Each round, every row
merges its leftmost pair of lowest rank; the columns behind it move up, and
rows without a pair left leave the matrix.  Very long pieces are rows of their
own and merge many equal pairs in a round, with the same result.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoflow.llm.texts import WordEncoder, slices, whole_text
from limnoflow.llm.tokenizer_files import SPLIT_PATTERN, read_ranks

NONE = np.iinfo(np.int32).max
PAD = 0xFFFFFFFF
#: Cells of one matrix; bounds a worker's memory.
MATRIX_CELLS = 2_000_000
#: Bytes from which a piece is merged on its own.
LONG_PIECE = 512

#: Pieces whose ids a worker remembers.
KNOWN_PIECES = 500_000


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
        return True
    except UnicodeDecodeError:
        return False


class PairTable:
    """Ranks of mergeable id pairs in an open-addressing hash table."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([(a << 32) | b for a, b in pairs], np.uint64)
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, int(4 * len(keys) + 1).bit_length())
        self.keys = np.full(1 << self.bits, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        at, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = self.values[at] == NONE
            _, first = np.unique(at[free], return_index=True)
            won = np.flatnonzero(free)[first]
            self.keys[at[won]], self.values[at[won]] = keys[left[won]], values[left[won]]
            lost = np.ones(len(left), bool)
            lost[won] = False
            left, at = left[lost], (at[lost] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NONE where it does not merge."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right
        at = self._slot(keys)
        found, out = self.keys[at], self.values[at]
        miss = np.flatnonzero((found != keys) & (out != NONE))
        while len(miss):
            at[miss] = (at[miss] + 1) & (len(self.keys) - 1)
            out[miss] = self.values[at[miss]]
            miss = miss[(self.keys[at[miss]] != keys[miss]) & (out[miss] != NONE)]
        return out


class ByteBpe:
    """Encoder and decoder for a vocabulary given as merge ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ids, self.pattern = ranks, regex.compile(pattern)
        self.bytes = {i: t for t, i in ranks.items()}
        self.single = np.array([ranks.get(bytes([b]), PAD) for b in range(256)], np.uint32)
        cuts = ((t[:k], t[k:], i) for t, i in ranks.items() for k in range(1, len(t)))
        # a piece that is a token itself is that token, whatever the merges give
        self.tokens = {t.decode(): np.array([i], "<u4").tobytes() for t, i in ranks.items() if _is_text(t)}
        self.known = dict(self.tokens)
        self.pairs = PairTable({(ranks[a], ranks[b]): i for a, b, i in cuts if a in ranks and b in ranks})

    def pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit numbers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        sizes, ids, counts, start = sizes[order], [], [], 0
        while start < len(order):
            if sizes[start] >= LONG_PIECE:
                ids.append(self.merge_long(pieces[order[start]]))
                counts.append([len(ids[-1])])
                start += 1
                continue
            widest = min(sizes[start] * 5 // 4 + 1, LONG_PIECE - 1)
            stop = min(np.searchsorted(sizes, widest, side="right"), start + max(1, MATRIX_CELLS // widest))
            flat, per_row = self._merge([pieces[k] for k in order[start:stop]], sizes[start:stop])
            ids.append(flat)
            counts.append(per_row)
            start = stop
        if not ids:
            return []
        raw = np.concatenate(ids).astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.concatenate(counts))).tolist()
        out = [b""] * len(pieces)
        for k, begin, end in zip(order.tolist(), [0, *ends], ends, strict=False):
            out[k] = raw[begin:end]
        return out

    def _merge(self, pieces: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of similar size, all in one array, and their number for each piece."""
        width = int(sizes.max(initial=0)) + 1
        ids = np.full((len(pieces), width), PAD, np.uint32)
        ids[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        rows, merged, counts = np.arange(len(pieces)), np.full_like(ids, PAD), np.zeros(len(pieces), np.int64)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            merged[rows[done], : ids.shape[1]] = ids[done]
            counts[rows[done]] = sizes[done]
            go = ~done
            rows, ids, ranks, sizes, at, best = rows[go], ids[go], ranks[go], sizes[go] - 1, at[go], best[go]
            if not len(rows):
                break
            here = np.arange(len(rows))
            behind = np.arange(ids.shape[1] - 1) > at[:, None]
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])
            ids[here, at] = best
            ranks = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids = np.concatenate([ids, np.full((len(rows), 1), PAD, np.uint32)], axis=1)[:, : int(sizes.max()) + 1]
            ranks = np.concatenate([ranks, np.full((len(rows), 1), NONE, np.int32)], axis=1)[:, : ids.shape[1] - 1]
            inside = at < ranks.shape[1]
            ranks[here[inside], at[inside]] = self.pairs.ranks(ids[here[inside], at[inside]], ids[here[inside], at[inside] + 1])
            left = at > 0
            ranks[here[left], at[left] - 1] = self.pairs.ranks(ids[here[left], at[left] - 1], ids[here[left], at[left]])
        return merged[merged != PAD], counts

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one piece, merging all places of its lowest pair in a round.

        Merged one by one from the left, these places would come next to each
        other too, until a merge makes a pair of still lower rank.  So the
        round ends with the first such merge.
        """
        ids = self.single[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.ranks(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == best)
            # of places that overlap, every other one from the left
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, number, 0))) % 2 == 0]
            merged = np.full(len(at), best, np.uint32)
            # the neighbours that each merge finds: on its left the places before it are merged, on its right none is
            before = np.where(np.diff(at, prepend=-3) == 2, merged, ids[at - 1])
            lower = self.pairs.ranks(before, merged) < best
            lower[0] &= at[0] > 0
            behind = at + 2 < len(ids)
            lower[behind] |= self.pairs.ranks(merged[behind], ids[at[behind] + 2]) < best
            if lower.any():
                at = at[: lower.argmax() + 1]
            ids[at] = best
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            at -= np.arange(len(at))
            changed = np.concatenate([at, at - 1])
            changed = changed[(changed >= 0) & (changed < len(ranks))]
            ranks[changed] = self.pairs.ranks(ids[changed], ids[changed + 1])
        return ids

    def units(self, units: list[str]) -> list[bytes]:
        """Ids of each unit as little-endian unsigned 32-bit numbers."""
        find, known = self.pattern.findall, self.known
        cut = [find(u) for u in units]
        new = list({p for pieces in cut for p in pieces if p not in known})
        if len(known) + len(new) > KNOWN_PIECES:
            self.known = known = dict(self.tokens)
            new = list({p for pieces in cut for p in pieces if p not in known})
        found = dict(zip(new, self.pieces([p.encode() for p in new]), strict=True))
        known.update((p, x) for p, x in found.items() if len(p) < 100)
        get = lambda p: known.get(p) or found[p]
        return [get(pieces[0]) if len(pieces) == 1 else b"".join(map(get, pieces)) for pieces in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_encoder(ranks_file: bytes, pattern: str) -> tuple[ByteBpe, WordEncoder]:
    bpe = ByteBpe(read_ranks(ranks_file), pattern)
    return bpe, WordEncoder(bpe.units)


def encode_texts(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and the token ids of every whole text; null counts as empty and has no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        _, words = byte_encoder(ranks_file, pattern)
        found = []
        for part in slices(texts):
            ids, starts = words.texts(part)
            found.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view(np.int32))))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return docs.select("doc_id", encode(whole_text()).alias("ids"))


def digest_round_trip(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode its ids, and return digests of both instead of the ids themselves.

    Ids and bytes of a text stay inside the task; the result is one short row
    per document, repeated rows included.  A null text is an empty one: it has
    no ids, and both digests are those of no bytes.
    """
    fields = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        bpe, words = byte_encoder(ranks_file, pattern)
        decimal = {i: str(i) for i in bpe.bytes}
        rows = []
        for part in slices(texts):
            ids, starts = words.texts(part)
            for k in range(len(part)):
                own = ids[starts[k] : starts[k + 1]].tolist()
                written = " ".join(map(decimal.__getitem__, own)).encode()
                decoded = b"".join(map(bpe.bytes.__getitem__, own))
                rows.append((len(own), hashlib.sha256(written).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])

    return docs.select("doc_id", digests(whole_text()).alias("d")).select("doc_id", "d.*")
