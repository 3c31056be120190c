"""Web archives packaged in ZIP files, written and read by byte range.

An archive holds WARC records, each compressed on its own, as one stored
member, and an index of their offsets as another. A reader needs the ZIP
directory at the end of the file and the index; it then fetches any record by
its byte range, without unpacking the archive. Directories in ZIP64 form, as
large archives have them, are read too.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import new_folder, stored

RECORDS, INDEX = "archive/records.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30      # a new archive starts beyond this size
READ_BYTES = 8 << 20         # neighbouring records are fetched together up to this size
REVISIT_BYTES = 1000         # equal payloads from this size on are stored once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A stored member of an archive: where its bytes lie in the file."""
    name: str
    offset: int
    size: int


def archive_members(file: pa.NativeFile) -> dict[str, Member]:
    """Locates the stored members of a ZIP file from its central directory.
    Compressed members are left out, as their content has no byte ranges."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    entries, length, start = struct.unpack_from("<10xHLL", tail, end)
    if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] == b"PK\x06\x07":
            record = file.read_at(56, struct.unpack_from("<8xQ", locator)[0])
            entries, length, start = struct.unpack_from("<32xQQQ", record)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(entries):
        method, packed, full, name_size, extra_size, note_size, header = struct.unpack_from(
            "<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        at += 46 + name_size + extra_size + note_size
        if method == 0:
            skip = struct.unpack_from("<26xHH", file.read_at(30, header))
            found[name] = Member(name, header + 30 + sum(skip), packed)
    return found


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that names another page's response
    and keeps only the HTTP header. Line breaks in a URL become spaces."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url or '')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if ": " in line)


def parse_record(record: bytes) -> dict:
    """``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (None for a
    revisit), and size and SHA-1 of the full payload. A response whose payload
    doesn't match its digest raises a ValueError."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    block = rest[:int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn != "<urn:page:>" else None
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    return {"page_id": number(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI", ""),
            "payload": None if revisit else payload, "payload_digest": digest,
            "payload_bytes": int(_fields(http)["Content-Length"]), "record_type": warc["WARC-Type"],
            "refers_to": number(warc["WARC-Refers-To"]) if revisit else None}


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, refers_to`` of each page.

    Of equal payloads of at least REVISIT_BYTES bytes, the one with the largest
    ``page_id`` is the original and the others refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("size"))
    originals = (rows.where(F.col("size") >= REVISIT_BYTES)
                 .groupBy(F.col("digest").alias("of_digest"))
                 .agg(F.max("size").alias("of_size"), F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where(F.col("copies") > 1))
    # Joined on size as well, so that both sides are exchanged for the join and a
    # payload that very many pages share can be split over tasks.
    joined = rows.join(originals, (F.col("digest") == F.col("of_digest")) & (F.col("size") == F.col("of_size")), "left")
    refers = F.when(F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return joined.select("page_id", "url", "html", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes every page as a WARC record and returns the list of archives written
    (``archive``, ``records``). ``date`` is the capture time to record.

    Each task writes archives of its own; those of failed attempts are not in
    the list. A NULL ``html`` is an empty payload; repeated rows give records of
    their own. Columns other than ``page_id``, ``url`` and ``html`` are not read.
    """
    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            store.create_dir(root, recursive=True)
            name, offset, index = f"{uuid.uuid4().hex}.wacz", 0, []
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and offset < ARCHIVE_BYTES:
                        record = gzip.compress(warc_record(
                            row["page_id"], row["url"], row["html"].encode("utf-8", "surrogatepass"), row["digest"],
                            row["refers_to"], date), 4, mtime=0)
                        member.write(record)
                        place = json.dumps({"filename": RECORDS, "offset": offset, "length": len(record)})
                        index.append(f"urn:page:{row['page_id']} {re.sub('[^0-9]', '', date)} {place}\n")
                        offset += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(with_originals(pages).mapInArrow(write, "archive string, records long"), "archives")


def read_ranges(file: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, found through its index and fetched by range."""
    members = archive_members(file)
    listed = file.read_at(members[INDEX].size, members[INDEX].offset).decode("utf-8").splitlines()
    places = [json.loads(line.split(" ", 2)[2]) for line in listed]
    start = 0
    while start < len(places):
        stop, first = start + 1, places[start]["offset"]
        while stop < len(places) and places[stop]["offset"] + places[stop]["length"] - first <= READ_BYTES:
            stop += 1
        length = places[stop - 1]["offset"] + places[stop - 1]["length"] - first
        data = file.read_at(length, members[places[start]["filename"]].offset + first)
        for place in places[start:stop]:
            at = place["offset"] - first
            yield gzip.decompress(data[at:at + place["length"]])
        start = stop


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed archives, see :func:`parse_record`."""
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema([f for f in fields if with_payload or f[0] != "payload"])

    def read(batches):
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for record in read_ranges(file):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, " \
            "record_type string, refers_to long"
    return (archives.select("archive").repartition(max(1, archives.count()))
            .mapInArrow(read, kinds if with_payload else kinds.replace("payload binary, ", "")))


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Writes the pages to new archives in the shared folder and reads them back."""
    return read_archives(write_archives(pages, new_folder(spark, "web")), with_payload=False)
