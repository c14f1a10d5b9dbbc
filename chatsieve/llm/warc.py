"""Web archives (WARC) that are written with an index and read by it.

Each task writes one archive file and returns one index row per record: file,
offset, length, address and digest.  Readers pick records from the index and
fetch neighbouring ones in one byte-range read.

Archives lie in a folder given as a URI that every executor can reach and
PyArrow can open (a shared path, ``hdfs``, ``s3`` or ``gs``).  A task writes
under a name of its own and the index lists only the files of finished tasks,
so a repeated or lost task leaves the archive whole.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import read_table, saved
from chatsieve.session import fresh_folder

LEAST_SHARED_BYTES = 1000
GAP, MOST_READ = 64 << 10, 8 << 20
TASK_BYTES = 64 << 20  # of archives read by one task
INDEX = "file string, offset long, length long, url string, digest string"


def open_folder(uri: str):
    """PyArrow's file system and path of a folder given as URI or path."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else "file://" + uri)


def record(page_id, url: str | None, payload: bytes, refers_to, revisit: bool, digest: str) -> bytes:
    """One record as a gzip member of its own.  A revisit holds the headers of
    its page but no payload."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n" \
        .encode() + (b"" if revisit else payload)
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{sha1}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and payload of one packed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = lambda block: dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
    headers = fields(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, payload, digest, refers_to`` as archives; return
    the stored index.  A row with ``refers_to`` becomes a revisit record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(root)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for start in range(0, batch.num_rows, 256):
                    for row in batch.slice(start, 256).to_pylist():
                        packed = record(row["page_id"], row["url"], row["payload"], row["refers_to"],
                                        row["revisit"], row["digest"])
                        out.write(packed)
                        rows.append((name, offset, len(packed), row["url"], row["digest"]))
                        offset += len(packed)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(),
                                                                     pa.string(), pa.string()))],
                        names=["file", "offset", "length", "url", "digest"])

    return saved(pages.mapInArrow(run, INDEX))


def read(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that an index lists, in order of their place.

    Records less than ``GAP`` bytes apart come in one read of at most
    ``MOST_READ`` bytes.  Returns the page's id as written, its whole payload's
    size and digest (a revisit states those of the page it refers to), the
    record type and the page referred to.  A payload that does not fit its
    digest is an error.
    """
    def run(batches):
        files, root = open_folder(folder)
        for batch in batches:
            out, group = [], []
            spans = sorted(zip(*(batch.column(n).to_pylist() for n in ("file", "offset", "length"))))
            for span in [*spans, None]:
                if group and (span is None or span[0] != group[0][0]
                              or span[1] - group[-1][1] - group[-1][2] > GAP
                              or span[1] + span[2] - group[0][1] > MOST_READ):
                    start = group[0][1]
                    with files.open_input_file(f"{root}/{group[0][0]}") as file:
                        data = file.read_at(group[-1][1] + group[-1][2] - start, start)
                    out += [described(data[at - start:at - start + size]) for _, at, size in group]
                    group = []
                group.append(span)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.string(),
                                                                pa.string(), pa.string()))],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    size = index.agg(F.sum("length")).first()[0] or 0  # the index itself is far too small to go by
    placed = (index.select("file", "offset", "length")
              .repartitionByRange(size // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset"))
    return placed.mapInArrow(run, "page_id string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to string")


def described(packed: bytes) -> tuple:
    headers, http, payload = parse(packed)
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    named = lambda urn: urn[len("<urn:page:"):-1] or None if urn else None
    if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return (named(headers["WARC-Record-ID"]), int(http["Content-Length"]), digest, headers["WARC-Type"],
            named(headers.get("WARC-Refers-To")))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Decide which pages repeat another's payload.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the
    one with the largest id is written in full and the others refer to it.  Rows
    that repeat that id are written in full too, and so are pages whose equals
    all have null ids.  A null page is empty.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = saved(pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
                    .select("page_id", F.sha1(payload).alias("digest")))
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")) \
        .where("n > 1 and refers_to is not null").drop("n")
    revisits = digests.join(last, "digest").where("not page_id <=> refers_to") \
        .select(F.struct("page_id", "digest").alias("key"), "refers_to").distinct()
    whole = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")) \
        .withColumn("key", F.struct("page_id", "digest"))
    return whole.join(revisits, "key", "left").select(
        "page_id", "url", "payload", "digest", "refers_to", F.col("refers_to").isNotNull().alias("revisit"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and describe the records read back."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    kind = pages.schema["page_id"].dataType
    archive = fresh_folder(spark, "archive")
    found = read(write(with_revisits(pages), archive), archive)
    return found.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind))
