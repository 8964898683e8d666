"""Token-id files: one concatenated id array per file, with Elias-Fano coded document boundaries.

Documents lie in ascending id order across and within files. A file holds

- the ids of its documents back to back, 2 bytes each if the vocabulary allows, else 4;
- the end of each document within that array, Elias-Fano coded;
- the document ids, Elias-Fano coded (documents with a null id come first and are only counted);
- a fixed trailer with the sizes of these parts.

A reader finds any document's ids from the coded boundaries without a table of
64-bit offsets.

Odd input: a null or empty text is a document with only its end id. Rows with
a repeated id are documents of their own, next to each other. An empty table
gives no files and an empty result.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopstat.llm import elias_fano, files
from loopstat.llm.tables import schema, task_each, written
from loopstat.llm.tokens import encoded, word_encoder
from loopstat.session import scratch_path

TRAILER = struct.Struct("<4sBqqq")
MAGIC = b"TKEF"
FILES = schema("path string, partition int, part int, n_docs long, n_tokens long")
READ = schema("doc_id long, start long, n_tokens long, ids_crc32 long")
#: A file is closed at this many ids, so that places within it fit 32 bits.
MAX_FILE_TOKENS = 1 << 28


class _Writer:
    def __init__(self, folder: str, partition: int, part: int, width: int):
        self.partition, self.part, self.width = partition, part, width
        self.path, self.out = files.create(folder, partition, ".tokens")
        self.ids: list[int] = []
        self.ends: list[int] = []
        self.nulls = self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.out.write(np.frombuffer(ids, "<u4").astype(f"<u{self.width}").tobytes())
        self.size += len(ids) // 4
        self.ends.append(self.size)
        if doc_id is None:
            self.nulls += 1
        else:
            self.ids.append(doc_id)

    def close(self) -> dict:
        ends, ids = elias_fano.encode(np.array(self.ends)), elias_fano.encode(np.array(self.ids, np.int64))
        self.out.write(ends + ids + TRAILER.pack(MAGIC, self.width, len(ends), len(ids), self.nulls))
        self.out.close()
        return {"path": self.path, "partition": self.partition, "part": self.part, "n_docs": len(self.ends),
                "n_tokens": self.size}


def write_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the files; one row per file written, in order of ``partition``, ``part``.

    ``tokenizer`` is the path of a ``tokenizers`` file that all executors can read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        end = end_id.to_bytes(4, "little")
        writer, done = None, []
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for start, bite in encoded(batch.column(1), encoder):
                for i, tokens in enumerate(bite, start):
                    if writer is None:
                        writer = _Writer(folder, TaskContext.get().partitionId(), len(done), width)
                    writer.add(ids[i], tokens + end)
                    if writer.size >= MAX_FILE_TOKENS:
                        done.append(writer.close())
                        writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_pylist(done, pa.schema([
            ("path", pa.string()), ("partition", pa.int32()), ("part", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    return written(ordered.mapInArrow(write, FILES), "token-files")


class TokenFile:
    """One file, open for reading documents by position."""

    def __init__(self, uri: str):
        store, path = files.located(uri)
        self.source = store.open_input_file(path)
        size = self.source.size()
        magic, self.width, n_ends, n_ids, self.nulls = TRAILER.unpack(self.source.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        coded = self.source.read_at(n_ends + n_ids, size - TRAILER.size - n_ids - n_ends)
        self.ends, self.ids = elias_fano.Reader(coded[:n_ends]), elias_fano.Reader(coded[n_ends:])

    def __len__(self) -> int:
        return len(self.ends)

    def documents(self, start: int, stop: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, first place in the file and token ids of documents ``start`` to ``stop``."""
        ends = self.ends.slice(start, stop)
        begin = self.ends.select(start - 1) if start else 0
        data = np.frombuffer(self.source.read_at(int(ends[-1] - begin) * self.width, begin * self.width), f"<u{self.width}")
        ids = [None] * max(0, min(stop, self.nulls) - start)
        ids += self.ids.slice(max(start, self.nulls) - self.nulls, stop - self.nulls).tolist()
        at = begin
        for doc_id, end in zip(ids, ends.tolist()):
            yield doc_id, at, data[at - begin:end - begin]
            at = end


def read_files(written_files: DataFrame) -> DataFrame:
    """Per document: id, ``start`` (ids of all documents before it), ``n_tokens`` and the checksum of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                for k in range(0, len(file), 1024):
                    rows = [(d, base + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                            for d, at, ids in file.documents(k, min(k + 1024, len(file)))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=READ.names)

    # one row per file, so a running total over all of them is small
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    listed = written_files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return task_each(listed).mapInArrow(read, READ)


def store_and_read(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write all documents below the checkpoint folder and read every one back."""
    return read_files(write_files(docs, tokenizer, scratch_path(docs.sparkSession, "tokens"), end_id))
