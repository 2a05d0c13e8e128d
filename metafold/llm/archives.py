"""Web archives in ZIP packages: written in parallel, read back by byte ranges.

A package holds ``archive/data.warc.gz`` (WARC records, each compressed by itself) and
``indexes/index.jsonl`` (where each record lies), both stored without further compression. So a
reader needs the ZIP directory and the index only, and can then fetch any record by its range:
nothing is ever unpacked to disk.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, small_side, stored
from metafold.session import new_output_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"

#: A package is closed beyond this size; a reading task fetches runs of about the second size.
PACKAGE_BYTES, RUN_BYTES = 1 << 30, 8 << 20

#: Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100

_RESULT = ("record_id string, url string, record_type string, payload binary, payload_bytes bigint, "
           "payload_digest string, refers_to string")


# --- ZIP directories -----------------------------------------------------------------------

def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Name -> (offset, length) of the stored members of a ZIP file, from its directories.

    ``file`` needs ``read_at(length, offset)`` only. ZIP64 fields are followed where the plain
    ones are full. Compressed or encrypted members cannot be read by range and are left out.
    """
    tail_at = max(0, size - 22 - 65535 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    _, _, _, count, length, at, _ = struct.unpack("<4H2LH", tail[end + 4:end + 22])
    if tail[max(0, end - 20):end].startswith(b"PK\x06\x07"):
        wide_at, = struct.unpack("<Q", tail[end - 12:end - 4])
        count, length, at = struct.unpack("<3Q", file.read_at(56, wide_at)[32:56])
    directory = file.read_at(length, at)
    found, p = {}, 0
    for _ in range(count):
        if directory[p:p + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        flags, method = struct.unpack("<2H", directory[p + 8:p + 12])
        packed, plain, n_name, n_extra, n_note = struct.unpack("<2L3H", directory[p + 20:p + 34])
        header, = struct.unpack("<L", directory[p + 42:p + 46])
        name = directory[p + 46:p + 46 + n_name].decode("utf-8", "replace")
        extra = directory[p + 46 + n_name:p + 46 + n_name + n_extra]
        p += 46 + n_name + n_extra + n_note
        while len(extra) >= 4:
            kind, n = struct.unpack("<2H", extra[:4])
            if kind == 1:  # ZIP64 holds only the fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0 and not flags & 1:
            n_name, n_extra = struct.unpack("<2H", file.read_at(4, header + 26))
            found[name] = header + 30 + n_name + n_extra, packed
    return found


# --- WARC records --------------------------------------------------------------------------

def _header_value(text: str | None) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                date: str) -> bytes:
    """One compressed record: the whole response, or a revisit that has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if refers_to else http + payload
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return (packer.compress("\r\n".join(["WARC/1.1", *head]).encode() + b"\r\n\r\n")
            + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush())


def parse_record(record: bytes) -> dict:
    """The parts of one unpacked record; the digest of a stored payload is computed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?im)^Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"record_id": fields["WARC-Record-ID"][1:-1], "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload": None if revisit else payload,
            "payload_bytes": size, "payload_digest": digest,
            "refers_to": fields["WARC-Refers-To"][1:-1] if revisit else None}


# --- Spark stages --------------------------------------------------------------------------

class _Package:
    """A package being written. Its name is new for each attempt of a task."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, record: bytes) -> None:
        self.records.write(record)
        self.index.append((self.size, len(record)))
        self.size += len(record)

    def close(self) -> str:
        self.records.close()
        self.zip.writestr(INDEX, "".join(json.dumps({"offset": a, "length": n}) + "\n" for a, n in self.index))
        self.zip.close()
        self.file.close()
        return self.path


def _write(folder: str, date: str, package_bytes: int):
    def run(batches):
        package = None
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to")]):
                package = package or _Package(folder)
                package.add(warc_record(*[x.as_py() for x in row], date))
                if package.size >= package_bytes:
                    yield pa.RecordBatch.from_pydict({"path": [package.close()]})
                    package = None
        if package:
            yield pa.RecordBatch.from_pydict({"path": [package.close()]})

    return run


def write_archives(records: DataFrame, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``records`` (record_id, url, payload, digest, refers_to) into ZIP packages.

    Returns the paths of the packages, below the shared folder. Only packages of finished
    tasks are listed, so a repeated task does no harm. No records give no packages.
    """
    folder = new_output_path(records.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(_write(folder, date, package_bytes), "path string"), "archive_list")


def _find_runs(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, inner = fs.FileSystem.from_uri(path)
            with system.open_input_file(inner) as file:
                found = members(file, file.size())
                at, _ = found[RECORDS]
                offset, length = found[INDEX]
                runs: list[list[int]] = []
                for line in file.read_at(length, offset).splitlines():
                    entry = json.loads(line)
                    if not runs or runs[-1][1] >= RUN_BYTES:
                        runs.append([at + entry["offset"], 0])
                    runs[-1][1] += entry["length"]
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(runs), "offset": pa.array([a for a, _ in runs], pa.int64()),
                "length": pa.array([n for _, n in runs], pa.int64())})


def _read_runs(batches) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}[t])
                        for n, t in (x.split() for x in _RESULT.split(", "))])
    for batch in batches:
        for path, offset, length in zip(*[batch.column(c).to_pylist() for c in ("path", "offset", "length")]):
            system, inner = fs.FileSystem.from_uri(path)
            with system.open_input_file(inner) as file:
                packed = file.read_at(length, offset)
            rows, size = [], 0
            while packed:
                unpack = zlib.decompressobj(31)
                rows.append(parse_record(unpack.decompress(packed)))
                packed = unpack.unused_data
                size += rows[-1]["payload_bytes"]
                if size >= RUN_BYTES or not packed:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the packages listed in ``archives`` (path).

    Returns record_id, url, record_type, payload (null for revisits), payload_bytes,
    payload_digest (hex SHA-256) and refers_to. A damaged record fails the job.
    """
    spark = archives.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(archives.repartition(tasks, "path").mapInArrow(
        _find_runs, "path string, offset bigint, length bigint"), "archive_runs")
    return runs.repartition(tasks, "path", "offset").mapInArrow(_read_runs, _RESULT)


def archive_pages(pages: DataFrame, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and read them back.

    Pages whose html is equal and has 100 bytes or more are stored once, under the smallest
    page_id; the others are revisits of it. Rows that repeat that page_id, and pages without
    any page_id to refer to, are stored in full. A null html is an empty payload. An empty table
    gives an empty result. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = stored(pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("original"))
                    .where("n > 1 and original is not null").drop("n"), "shared_payloads")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = pages.join(small_side(shared), "digest", "left").select(
        name("page_id").alias("record_id"), "url", "payload", "digest",
        F.when(~F.col("original").eqNullSafe(F.col("page_id")) & F.col("original").isNotNull(),
               name("original")).alias("refers_to"))
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("bigint")
    return read_archives(write_archives(records, package_bytes)).select(
        page("record_id").alias("page_id"), "url", "record_type", "payload", "payload_bytes",
        "payload_digest", page("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in ZIP packages and report each record as it reads back."""
    return archive_pages(read_rows(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
