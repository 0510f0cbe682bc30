"""Web archives packaged as ZIP files: write WARC records, and read them back by ranges.

A package stores one gzipped WARC file, a gzip member for each record, and an index of where
each record lies. The reader parses the ZIP central directory (ZIP64 included), finds these
stored members, and reads records by their byte ranges; nothing is extracted. Packages lie in
any file system that Arrow can open.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.support import ready, slices, strings
from encore.session import ensure_checkpoint_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 100
#: Bytes of records that a reading task takes, about.
READ_BYTES = 16_000_000


def _record(page_id: int | None, url: str, html: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if refers_to is None else b"")
    own_id = f"urn:page:{'' if page_id is None else page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{own_id}>",
            f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39)) or own_id}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_packages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` into packages in ``folder``; returns ``(path, bytes)`` of each.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the smallest id is a
    response and the others revisit it. Null texts are empty, pages without an id stay without
    one, and pages that repeat an id are records of their own. A task that runs again writes
    another file, and only files of finished tasks are listed.
    """
    ready(spark)
    ensure_checkpoint_dir(spark)
    text = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), text.alias("html"), F.sha2(text, 256).alias("digest"))
    firsts = own.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        path, index, at = f"{base}/{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(path) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in (b for group in ([first], batches) for b in group):
                    for part in slices(batch, "html"):
                        ids, digests, leads = (part.column(c).to_pylist() for c in ("page_id", "digest", "first"))
                        for page_id, url, html, digest, lead in zip(ids, strings(part, "url"), strings(part, "html"), digests, leads):
                            made = gzip.compress(_record(page_id, url, html.encode(), digest, None if lead in (None, page_id) else lead), 5)
                            data.write(made)
                            index.append(json.dumps({"id": page_id, "offset": at, "length": len(made)}))
                            at += len(made)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"], "bytes": [at]})

    return own.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first") \
        .mapInArrow(run, "path string, bytes long").checkpoint(eager=True)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each uncompressed member of a ZIP file begins, and its size."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = file.read_at(20, tail_at + end - 20)
        record = file.read_at(56, struct.unpack_from("<4xIQ", locator)[1])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, at = directory[at + 46 + name_size:at + 46 + name_size + extra_size], at + 46 + name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:  # the numbers that don't fit in 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + own:]
        if method == 0:
            found[name] = header + 30 + sum(struct.unpack("<HH", file.read_at(4, header + 26))), packed
    return found


def parse(record: bytes) -> dict:
    """Type, ids, digest and payload of one WARC record; a revisit has no payload but its size."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(own) if (own := fields.get(name, "").rpartition(":")[2].rstrip(">")) else None
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "stated_digest": fields["WARC-Payload-Digest"].rpartition(":")[2], "stated_bytes": size,
            "payload": body if fields["WARC-Type"] == "response" else None}


def read_packages(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """All records of ``packages(path, bytes)``: ids, url, type, stated digest and size, and the payload."""
    ready(spark)
    total = packages.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, own = fs.FileSystem.from_uri(path)
                with system.open_input_file(own) as file:
                    members = stored_members(file)
                    at, size = members[INDEX]
                    places = [json.loads(line) for line in file.read_at(size, at).splitlines()]
                runs: list[list[int]] = []  # neighbouring records, to be read at once
                for place in places:
                    if not runs or runs[-1][1] > READ_BYTES // 16:
                        runs.append([members[DATA][0] + place["offset"], 0])
                    runs[-1][1] += place["length"]
                yield pa.RecordBatch.from_pydict({"path": [path] * len(runs), "start": [r[0] for r in runs], "size": [r[1] for r in runs]})

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("stated_digest", pa.string()), ("stated_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                system, own = fs.FileSystem.from_uri(place["path"])
                with system.open_input_file(own) as file:
                    records = gzip.decompress(file.read_at(place["size"], place["start"]))
                rows, at = [], 0
                while at < len(records):
                    head = records.index(b"\r\n\r\n", at) + 4
                    end = head + int(records[at:head].rpartition(b"Content-Length: ")[2])
                    rows.append(parse(records[at:end]))
                    at = end + 4
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(spark.sparkContext.defaultParallelism, total // READ_BYTES)
    return packages.select("path").mapInArrow(index, "path string, start long, size long").repartition(int(tasks)) \
        .mapInArrow(read, "page_id long, url string, record_type string, refers_to long, stated_digest string, stated_bytes long, payload binary")
