"""Token ids of a corpus in Arrow files that training reads without copying.

The documents' ids follow one another in id order and are cut into sequences of equal length. A file is in
the Arrow IPC file format; each row of its record batches is one sequence: fixed-size lists of ids and of the
mask, which is false on the padding at a file's end, and the documents that begin there. All batches but a
file's last hold equally many sequences, so a sequence's place follows from its number, and a memory-mapped
file gives its ids as a view.

Tasks write the files themselves and report them to the table ``files`` in the same folder. A lost task runs
again under another file name, and only the files in that table count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.llm.tokens import load_tokenizer

BATCH_TOKENS = 1 << 20


def _batch_sequences(length: int) -> int:
    return max(1, BATCH_TOKENS // length)


class SequenceFile:
    """Random access to one file's sequences, masks and documents."""

    def __init__(self, path: str):
        store, inside = fs.FileSystem.from_uri(path)
        self.source = pa.memory_map(inside) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inside)
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.per_batch = _batch_sequences(self.length)
        self.at, self.batch = -1, None

    def __enter__(self) -> SequenceFile:
        return self

    def __exit__(self, *_) -> None:
        self.source.close()

    def _rows(self, batch: int) -> pa.RecordBatch:
        if batch != self.at:
            self.at, self.batch = batch, self.reader.get_batch(batch)
        return self.batch

    def _batch_ids(self, batch: int) -> np.ndarray:
        return self._rows(batch)["ids"].values.to_numpy(zero_copy_only=True)

    def ids(self, sequence: int) -> np.ndarray:
        """A sequence's ids, as a view of the file."""
        batch, row = divmod(sequence, self.per_batch)
        return self._batch_ids(batch)[row * self.length : (row + 1) * self.length]

    def mask(self, sequence: int) -> pa.BooleanArray:
        """Which of a sequence's places hold ids, as a view of the file."""
        batch, row = divmod(sequence, self.per_batch)
        return self._rows(batch)["mask"].values.slice(row * self.length, self.length)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from the file's id number ``start`` on, across sequences and batches."""
        held, parts = self.per_batch * self.length, []
        while count > 0:
            batch, first = divmod(start, held)
            parts.append(self._batch_ids(batch)[first : first + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def documents(self) -> Iterator[tuple[object, int, int]]:
        """Id, first id number in the file and number of ids of each document, in order."""
        for batch in range(self.reader.num_record_batches):
            for d in self._rows(batch)["documents"].flatten().to_pylist():
                yield d["doc_id"], d["start"], d["n_tokens"]


class _SequenceWriter:
    """Cuts the ids of successive documents into record batches; holds one batch at a time."""

    def __init__(self, path: str, length: int, id_type: pa.DataType, token_type: pa.DataType):
        self.length, self.held, self.pieces, self.begun = length, 0, [], []
        self.tokens = self.written = 0
        self.token_type = token_type
        self.document = pa.struct([("doc_id", id_type), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.schema = pa.schema([("ids", pa.list_(token_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(self.document))])
        store, inside = fs.FileSystem.from_uri(path)
        store.create_dir(inside.rsplit("/", 1)[0], recursive=True)
        self.sink = store.open_output_stream(inside)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.begun.append((doc_id, self.tokens, len(ids)))
        self.pieces.append(ids)
        self.tokens += len(ids)
        self.held += len(ids)
        full = _batch_sequences(self.length) * self.length
        if self.held >= full:
            ids = np.concatenate(self.pieces)
            whole = len(ids) // full * full
            for at in range(0, whole, full):
                self._write(ids[at : at + full])
            self.pieces, self.held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.token_type.to_pandas_dtype())
        padded[: len(ids)] = ids
        end = self.written + len(ids)
        here = [d for d in self.begun if d[1] < end]
        self.begun = self.begun[len(here) :]
        firsts = np.searchsorted([start for _, start, _ in here], self.written + np.arange(rows + 1) * self.length)
        documents = pa.array([dict(zip(("doc_id", "start", "n_tokens"), d)) for d in here], self.document)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), self.length),
            pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), documents),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, self.schema)], schema=self.schema))
        self.written = end

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.pieces))
        self.file.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, length: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the ids of all whole texts, each followed by ``end_id``, to the new folder ``path``.

    Documents are in ascending order of their id, null ids first, and rows with equal ids by their text. A
    null or empty text has only the end id. Other columns are not read. An empty table gives no files.
    ``path`` must be reachable from all executors. Ids take 16 bits each where the vocabulary allows it.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, out = load_tokenizer(tokenizer_path), TaskContext.get(), None
        token_type = pa.uint16() if max(tokenizer.size - 1, end_id) < 1 << 16 else pa.uint32()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out = out or _SequenceWriter(f"{path}/{name}", length, batch.schema.field(0).type, token_type)
                out.add(doc_id, np.append(tokenizer.ids(text.as_py() or ""), np.uint32(end_id)))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "name": [name], "n_tokens": [out.tokens]})

    text = F.col(text_column)
    ordered = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(written, "part bigint, name string, n_tokens bigint").write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit). One task reads one file; the list of files passes the driver.
    """
    files, first = [], 0
    for f in spark.read.parquet(f"{path}/files").orderBy("part").toLocalIterator():
        files.append((f"{path}/{f['name']}", first))
        first += f["n_tokens"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with SequenceFile(row["file"]) as file:
                    rows, held = [], 0
                    for doc_id, start, count in file.documents():
                        rows.append((doc_id, row["first"] + start, count, file.tokens(start, count).astype("<u4").tobytes()))
                        held += count
                        if held >= BATCH_TOKENS:
                            yield _document_rows(rows)
                            rows, held = [], 0
                    if rows:
                        yield _document_rows(rows)

    listed = spark.createDataFrame(files, "file string, first bigint").repartition(max(1, len(files)))
    return listed.mapInArrow(documents, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def _document_rows(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, counts, tokens = zip(*rows)
    id_type = pa.int64() if all(i is None or isinstance(i, int) for i in ids) else None
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(starts), pa.array(counts), pa.array(tokens)], names=["doc_id", "start", "n_tokens", "ids"])
