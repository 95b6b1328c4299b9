"""Pack tokenised documents into fixed-length training sequences by best-fit decreasing.

Each task packs its own documents in blocks of bounded size, so nothing is shuffled and memory does not
grow with the input. A document longer than a sequence is first cut into full sequences; its rest and the
shorter documents are placed longest first, each into the open sequence with the least room that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.llm.tokens import load_tokenizer

END_OF_DOCUMENT = 0
BLOCK_TOKENS = 12_000_000


class OpenSequences:
    """Sequences that still have room, in a segment tree indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.leaves)  # open sequences below each node
        self.ids: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.ids[room].append(sequence)
        node = self.leaves + room
        while node:
            self.held[node] += 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``size``."""
        held, node = self.held, self.leaves + size
        if not held[node]:
            while node > 1 and (node & 1 or not held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if held[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            held[node] -= 1
            node >>= 1
        return room, self.ids[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and how many sequences were opened."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, opened = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = rooms.take_tightest(size) if size < capacity else None
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > size:
            rooms.add(room - size, int(sequence[i]))
    return sequence, offset, opened


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``length`` tokens.

    A document's tokens are its text's ids followed by the end-of-document id 0; a null or empty text has
    only that one. Returns per piece ``doc_id`` (as given, also if null or repeated), ``start`` (its
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Other input columns are not read; an empty table gives no pieces.
    """
    out = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() << 36
        keys, tokens, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal keys, tokens, held, first
            owner = np.repeat(np.arange(len(tokens)), [-(-len(t) // length) for t in tokens])
            start = np.concatenate([np.arange(0, len(t), length) for t in tokens])
            total = np.array([len(t) for t in tokens])[owner]
            size = np.minimum(length, total - start)
            sequence, offset, opened = best_fit_decreasing(size, length)
            for at in range(0, len(owner), 5000):
                part = slice(at, at + 5000)
                ids = [tokens[d][s : s + n].tobytes() for d, s, n in zip(owner[part], start[part], size[part])]
                columns = [start[part], size[part], ids, total[part], first + sequence[part], offset[part]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[d] for d in owner[part]], key_type), *(pa.array(c, t) for c, (_, t) in zip(columns, out))],
                    names=["doc_id", *(name for name, _ in out)],
                )
            keys, tokens, held, first = [], [], 0, first + opened

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                keys.append(key)
                tokens.append(ids)
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from flush()
        if tokens:
            yield from flush()

    key_type = docs.schema[id_column].dataType.simpleString()
    fields = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(packed, f"doc_id {key_type}, {fields}")
