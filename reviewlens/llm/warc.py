"""Web archives: writing pages as WARC records and reading them back in sequence.

Each record is a gzip member of its own, so a reader can start at any record
and a damaged one spoils no other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_table
from reviewlens.session import materialize, work_dir

MIN_REVISIT_BYTES = 1000
CHUNK = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as Spark writes it (file:/..., hdfs://..., s3://...)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with an HTTP response, or with its head only if another record has the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {re.sub(r'\s', '%20', url)}",
            "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is None:
        http += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + b"\r\n\r\n", 6, mtime=0)


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, inflated piece by piece."""
    data = stream.read(CHUNK)
    while data:
        inflater, parts = zlib.decompressobj(wbits=31), []
        while not inflater.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflater.decompress(data))
            data = inflater.unused_data if inflater.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def read_fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record head, HTTP head and payload of every record, in file order.

    The stated lengths must frame the record exactly, and a response's payload
    must have the stated digest; otherwise ValueError names the record.
    """
    for record in members(stream):
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = read_fields(head)
        name, length = fields["warc-record-id"], int(fields["content-length"])
        if rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {name} is not as long as stated")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        http_fields = read_fields(http)
        if fields["warc-type"] == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if len(payload) != int(http_fields["content-length"]) or fields["warc-payload-digest"] != f"sha1:{digest}":
                raise ValueError(f"the payload of record {name} is damaged")
        yield fields, http_fields, payload


def with_revisits(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, html, digest and refers_to.

    Of pages with equal content of at least MIN_REVISIT_BYTES, all but those
    with the largest page_id refer to it. Only digests that occur twice are
    kept for the join; they are written first, so that their real size decides
    whether they are broadcast.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"))
    repeated = materialize(
        pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("_response"), F.count(F.lit(1)).alias("_pages"))
        .where("_pages > 1").select("digest", "_response"), "repeated-pages")
    return pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("page_id") != F.col("_response"), F.col("_response")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive file per task into ``folder`` and return their paths.

    ``folder`` must be on storage that all executors reach. A task that runs
    again writes a new file; the returned table names only the files of tasks
    that finished, so lost executors leave no half or double records in it.
    Null addresses and contents count as empty; repeated rows are written each.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        name, count = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page_id, url, html, digest, refers_to = (v.as_py() for v in row)
                    out.write(write_record(page_id, url, html.encode(), digest, refers_to))
                    count += 1
        yield pa.RecordBatch.from_pydict({"file": [name.rpartition("/")[2]], "records": [count]})

    return materialize(with_revisits(pages).mapInArrow(run, "file string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, with_html: bool = False) -> DataFrame:
    """Every record of the archive files, each file read from start to end by one task."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def page(reference: str | None) -> int | None:
        return int(RECORD_ID.fullmatch(reference)[1]) if reference else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        names = [part.split()[0] for part in schema.split(", ")] + (["html"] if with_html else [])
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

        def flush(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], types[i]) for i in range(len(names))], names=names)

        for file in (f for batch in batches for f in batch.column(0).to_pylist()):
            rows = []
            with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                for head, http, payload in read_records(stream):
                    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                    kind = head["warc-type"]
                    rows.append((page(head["warc-record-id"]), int(http["content-length"]), digest, kind,
                                 page(head.get("warc-refers-to")),
                                 payload.decode() if with_html and kind == "response" else None))
                    if len(rows) == 1000:
                        yield flush(rows)
                        rows = []
            yield flush(rows)

    files = archives.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(
        run, schema + (", html string" if with_html else ""))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page in the session's shared folder and read the archives back."""
    target = work_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, folder, "pages"), target), target)
