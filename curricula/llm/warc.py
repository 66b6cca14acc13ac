"""Web archives packed in ZIP files: writing pages and reading records by range.

Each ZIP file holds one archive member, stored as it is, whose records are
compressed one by one, and one index member that gives every record's place.  The reader finds both through the
central directory (or its ZIP64 form) and reads stretches of records straight
from the file, so nothing is extracted and one large file feeds many tasks.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.sources.sinks import stored

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/records.jsonl"
PAGE = "urn:page:"
END_OF_DIRECTORY, ZIP64_LOCATOR, ZIP64_END = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"
UNKNOWN = 0xFFFFFFFF


def with_leaders(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, sha1, refers_to): equal payloads refer to the smallest page_id that has them.

    Payloads under ``least_bytes`` never refer.  A null page_id is larger than
    any other; rows that repeat the smallest page_id are all kept in full.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    leaders = stored(pages.groupBy(F.sha1("payload").alias("sha1")).agg(F.min("page_id").alias("leader")), "payloads")
    follows = (F.octet_length("payload") >= least_bytes) & ~F.coalesce(F.col("page_id") == F.col("leader"), F.lit(False))
    return (pages.withColumn("sha1", F.sha1("payload")).join(leaders, "sha1")
            .select("page_id", "url", "payload", "sha1", F.when(follows, F.col("leader")).alias("refers_to")))


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit keeps the HTTP header with the payload's length but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = f"{PAGE}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {re.sub(r'\s', '%20', url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str | None = None, most_bytes: int = 1 << 28) -> DataFrame:
    """Write the result of ``with_leaders`` as ZIP files below ``folder``; returns their paths.

    ``folder`` must be one that all executors share.  Every attempt of a task
    writes files of its own, and only those of finished tasks are listed.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                yield from zip(*(c.to_pylist() for c in batch.slice(first, 256).columns), strict=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        todo = rows(batches)
        row = next(todo, None)
        while row is not None:
            store, base = fs.FileSystem.from_uri(folder)
            store.create_dir(base, recursive=True)
            path = f"{base}/pages-{uuid.uuid4().hex}.zip"
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                at, places = 0, []
                with package.open(ARCHIVE, "w", force_zip64=True) as member:
                    while row is not None and at < most_bytes:
                        data = gzip.compress(record(*row, date), compresslevel=3, mtime=0)
                        member.write(data)
                        places.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(todo, None)
                package.writestr(INDEX, "\n".join(places))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(pages.mapInArrow(write, "path string"), "archive-list")


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name to (first byte, size) of the stored members, from the central directory."""
    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    size = file.size()
    tail = read(max(0, size - 65_557), min(size, 65_557))
    end = tail.rfind(END_OF_DIRECTORY)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack("<II", tail[end + 12:end + 20])
    if tail[max(0, end - 20):end][:4] == ZIP64_LOCATOR:
        wide = read(struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        if wide[:4] != ZIP64_END:
            raise ValueError("broken ZIP64 directory")
        length, start = struct.unpack("<QQ", wide[40:56])
    directory, at, members = read(start, length), 0, {}
    while at < len(directory):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, names, extras, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:  # wide values stand in this order, each only if its narrow field is full
            kind, many = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = list(struct.unpack(f"<{many // 8}Q", extra[4:4 + many // 8 * 8]))
                full = wide.pop(0) if full == UNKNOWN else full
                packed = wide.pop(0) if packed == UNKNOWN else packed
                header = wide.pop(0) if header == UNKNOWN else header
            extra = extra[4 + many:]
        if method == zipfile.ZIP_STORED:
            skip = sum(struct.unpack("<HH", read(header + 26, 4)))
            members[name] = header + 30 + skip, packed
        at += 46 + names + extras + comment
    return members


def parse_record(data: bytes) -> dict:
    """page_id, url, payload (None for a revisit), payload_bytes, payload_digest, record_type, refers_to."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = (re.fullmatch(f"<{PAGE}(-?\\d+)>", fields.get(n, "")) for n in ("WARC-Record-ID", "WARC-Refers-To"))
    whole = fields["WARC-Type"] == "response"
    return {"page_id": int(page[1]) if page else None, "url": fields.get("WARC-Target-URI"),
            "payload": payload if whole else None,
            "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": (base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole
                               else fields["WARC-Payload-Digest"].removeprefix("sha1:")),
            "record_type": fields["WARC-Type"], "refers_to": int(refers[1]) if refers else None}


def read_archives(paths: DataFrame, folder: str, with_payload: bool = True, stretch: int = 1 << 22) -> DataFrame:
    """All records of the ZIP files in ``paths`` (see ``parse_record``).

    Files are read in stretches of about ``stretch`` bytes that many tasks share.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_file(path) as file:
                members = zip_members(file)
                start, size = members[INDEX]
                file.seek(start)
                places = [json.loads(line) for line in file.read(size).splitlines()]
            parts: list[list[int]] = []
            for place in places:
                if not parts or sum(parts[-1]) >= stretch:
                    parts.append([])
                parts[-1].append(place["length"])
            begins = [members[ARCHIVE][0]]
            for part in parts:
                begins.append(begins[-1] + sum(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(parts)), pa.array(begins[:-1], pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                names=["path", "start", "lengths"])

    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    if not with_payload:
        del kinds["payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, start, lengths in (row.values() for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(path) as file:
                file.seek(start)
                found = [parse_record(gzip.decompress(file.read(n))) for n in lengths]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], kind) for n, kind in kinds.items()],
                                             names=list(kinds))

    parts = paths.mapInArrow(locate, "path string, start long, lengths array<long>")
    many = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ", ".join(f"{n} {'long' if k == pa.int64() else k}" for n, k in kinds.items())
    return parts.repartition(many, "path", "start").mapInArrow(read, schema)
