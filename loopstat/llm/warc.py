"""Web archives without repeated payloads: later copies become revisit records.

Only headers are shuffled to find copies: payload digest and page id. A page
whose payload is at least ``MIN_PAYLOAD`` bytes and equals that of a page with
a smaller id is written as a revisit record, which names the page that holds
the payload. Archives are ``.warc.gz`` files with one gzip member per record,
written in parallel below a shared folder; their headers are made afresh.

Odd input: a null page is an empty payload. A null page id counts as larger
than all others. Rows that repeat the smallest id of a payload are all
written in full. A null url leaves out the target field. An empty table gives
no archives and an empty result.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.llm import files
from loopstat.llm.tables import schema, task_each, written
from loopstat.session import scratch_path

MIN_PAYLOAD = 100
#: An archive is closed at this many compressed bytes.
MAX_ARCHIVE = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
ARCHIVES = schema("path string, n_records long")
RECORDS = schema("page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
                 " refers_to long, payload binary")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def resolve(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Each page with its digest and, for a copy, ``refers_to`` and ``refers_to_url``; a copy's payload is dropped."""
    payload = F.coalesce(F.col(html), F.lit(""))
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "url")
    originals = (pages.where(F.col("size") >= MIN_PAYLOAD).groupBy("digest")
                 .agg(F.min(order).alias("first"), F.max(order).alias("last"))
                 .where(~F.col("first.page_id").eqNullSafe(F.col("last.page_id"))))
    originals = written(originals.select(F.col("digest").alias("known"), F.col("first.page_id").alias("original"),
                                         F.col("first.url").alias("original_url")), "originals")
    found = pages.join(originals, F.col("digest") == F.col("known"), "left")
    copy = F.col("known").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return found.select("page_id", "url", "digest", "size", F.when(copy, F.col("original")).alias("refers_to"),
                        F.when(copy, F.col("original_url")).alias("refers_to_url"), F.when(~copy, F.col("payload")).alias("payload"))


def _record(page_id, url, digest, size, refers_to, refers_to_url, payload, now: str) -> bytes:
    fields = [("WARC-Type", "revisit" if payload is None else "response"), ("WARC-Record-ID", _record_id(page_id, digest)),
              ("WARC-Date", now), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Page-Id", page_id), ("Payload-Length", size)]
    block = HTTP
    if payload is None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to, digest)),
                   ("WARC-Refers-To-Target-URI", refers_to_url), ("Refers-To-Page-Id", refers_to)]
    else:
        block += payload.encode()
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "".join(f"{k}: {str(v).replace('\r', '%0D').replace('\n', '%0A')}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(resolved: DataFrame, folder: str) -> DataFrame:
    """Write one or more archives per task; one row per finished archive."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        done, path, out, n = [], None, None, 0
        for batch in batches:
            for i in range(len(batch)):
                if out is None:
                    path, out = files.create(folder, TaskContext.get().partitionId(), ".warc.gz")
                    n = 0
                out.write(gzip.compress(_record(*(c[i].as_py() for c in batch.columns), now), 4))
                n += 1
                if out.tell() >= MAX_ARCHIVE:
                    out.close()
                    done.append((path, n))
                    out = None
        if out is not None:
            out.close()
            done.append((path, n))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                                         names=ARCHIVES.names)

    return written(resolved.mapInArrow(write, ARCHIVES), "archives")


def _records(path: str) -> Iterator[tuple]:
    store, at = files.located(path)
    with store.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
        while source.readline():  # the version line
            fields = {}
            while (line := source.readline().strip()):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = source.read(int(fields["Content-Length"]))
            source.read(4)
            number = {k: int(fields[k]) if k in fields else None for k in ("Page-Id", "Refers-To-Page-Id", "Payload-Length")}
            kind, digest, payload = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
            if kind == "response":
                payload = block.partition(b"\r\n\r\n")[2]
                if hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"payload of page {fields.get('Page-Id')} in {path} does not match its digest")
                number["Payload-Length"] = len(payload)
            yield (number["Page-Id"], fields.get("WARC-Target-URI"), kind, number["Payload-Length"], digest,
                   number["Refers-To-Page-Id"], payload)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives listed; a response's payload is checked against its digest."""
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=RECORDS.names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in _records(path):
                    rows.append(record if with_payload else (*record[:-1], None))
                    size += len(rows[-1][-1] or b"") + 200
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return task_each(archives.select("path")).mapInArrow(read, RECORDS)


def archive(pages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Write all pages to archives below the checkpoint folder and read them back."""
    folder = scratch_path(pages.sparkSession, "warc")
    return read_archives(write_archives(resolve(pages), folder), with_payload)
