"""Packing of documents into token sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoflow.llm.texts import slices, whole_text
from limnoflow.llm.tokenizer_files import byte_json_encoder

COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
}


def attention_cost(length: int, linear: float = 1.0, quadratic: float = 1 / 512) -> float:
    """Estimated cost of a piece: work per token, and per pair of tokens that attend to each other."""
    return linear * length + quadratic * length * length


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts: (document, start, length, sequence, offset) per piece.

    Full sequences are cut off long documents first.  The rest goes, longest
    first, to the sequence of lowest cost that has room for it.  Where none has
    room, the document is cut to fill the cheapest one.  There are no more
    sequences than the tokens need, so less than one sequence is padding.
    """
    out, rest, sequence = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            out.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if n % capacity:
            rest.append((n % capacity, doc))
    opened = -(-sum(n for n, _ in rest) // capacity)
    # by free tokens: the open sequences as a heap of (cost, sequence), and the cost of its cheapest
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    by_room[capacity] = [(0.0, sequence + k) for k in range(opened)]
    cheapest = np.full(capacity + 1, np.inf)
    cheapest[capacity] = 0.0 if opened else np.inf
    for n, doc in sorted(rest, key=lambda x: (-x[0], x[1])):
        start = lengths[doc] - n
        while n:
            room = n + int(cheapest[n:].argmin())
            if cheapest[room] == np.inf:
                room = 1 + int(cheapest[1:].argmin())
            cost, chosen = heappop(by_room[room])
            cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
            take = min(n, room)
            out.append((doc, start, take, chosen, capacity - room))
            heappush(by_room[room - take], (cost + attention_cost(take), chosen))
            if room > take:
                cheapest[room - take] = by_room[room - take][0][0]
            start, n = start + take, n - take
    return out


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: where it starts in the document, and where it lies in a sequence.

    Every document is its token ids and then ``end_id``; a null or empty text
    is that id alone.  Documents are packed in groups of a few megabytes
    inside the task that reads them, so no text is shuffled; each group ends
    with less than one sequence of padding.  Repeated rows are packed each on
    their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_json_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            names, before = batch.column(0).to_pylist(), 0
            for part in slices(batch.column(1)):
                ids, starts = encoder.texts(part)
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                sizes = np.diff(starts).tolist()
                rows = [
                    (names[before + d], at, n, crc32(ids[starts[d] + at : starts[d] + at + n]), sizes[d], sequence + s, offset)
                    for d, at, n, s, offset in pack_lengths(sizes, capacity)
                ]
                sequence = max(r[5] for r in rows) + 1
                before += len(part)
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), COLUMNS.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, list(COLUMNS))

    schema = ", ".join(f"{c} long" for c in COLUMNS)
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(pack, schema)
