"""Web archives (WARC files) with a two-level capture index.

Pages are sorted by a url key whose host is reversed (``com,example,www)/path``), so the pages of a
site lie together. Each task writes one archive of its part of that order, a gzip member per
record, and beside it an index: blocks of captures, compressed, and a directory with the first key
of every block. Looking up a key searches the archives' key ranges, then one directory, reads the
blocks that may hold the key, and from the archive only the byte ranges they name.

Files are written under names of their own and count only once their task has returned them, so a
task that is lost and run again leaves no half-written archive in use. The folder must be one that
all executors reach: a path, or a uri that pyarrow's file systems know.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.llm.text import broadcast_if_small, table
from elrwatch.llm.url_filter import host_of, path_of
from elrwatch.session import cut_lineage, new_work_dir

BLOCK_CAPTURES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Reversed host, path and query; empty for a null url."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.coalesce(F.concat(host, F.lit(")"), path_of(url), query), F.lit(""))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = lambda i: f"<urn:x-page:{'' if i is None else i}>"
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        header["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        header |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": name(refers_to)}
    lines = "".join(f"{field}: {value}\r\n" for field, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """``page_id``, ``payload`` (null for a revisit), its size and digest, ``record_type``, ``refers_to``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(header["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda field: int(i) if (i := header.get(field, "<:>")[1:-1].rpartition(":")[2]) else None
    revisit = header["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": header["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


def with_first_copy(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page_id with the same payload, null for that page.

    Payloads under ``least_bytes`` never refer to another.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload, 256)
    copies = (
        pages.where(F.octet_length(payload) >= least_bytes)
        .select(digest.alias("digest"), "page_id")
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 AND first IS NOT NULL")
        .select("digest", "first")
    )
    return (
        pages.select("page_id", "url", "html", digest.alias("digest"))
        .join(broadcast_if_small(copies, 200_000), "digest", "left")
        .withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
        .drop("digest", "first")
    )


@dataclass
class Archive:
    """Where the files lie, and each one's name with its first and last key, in order."""

    folder: str
    files: list[tuple[bytes, bytes, str]]


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> Archive:
    """Write a record for every row of ``pages`` (columns page_id, url, html), a null html as empty."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches):
        store, path = fs.FileSystem.from_uri(folder)
        name, offset, block, directory, last = uuid.uuid4().hex, 0, [], [], ""
        with (
            store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as archive,
            store.open_output_stream(f"{path}/{name}.index.gz", compression=None) as index,
        ):

            def close_block():
                data = gzip.compress(json.dumps(block).encode(), 3)
                directory.append((block[0][0], index.tell(), len(data)))
                index.write(data)
                block.clear()

            for batch in batches:
                for key, page_id, url, html, refers_to in zip(*[column.to_pylist() for column in batch.columns]):
                    data = gzip.compress(record(page_id, url, (html or "").encode(), refers_to, date), 3)
                    archive.write(data)
                    block.append((key, offset, len(data)))
                    offset, last = offset + len(data), key
                    if len(block) == BLOCK_CAPTURES:
                        close_block()
            if block:
                close_block()
        if directory:
            with store.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0]], "last": [last], "name": [name]})

    key = url_key(F.col("url")).alias("key")
    # Page ids split a key that many pages share over several archives.
    ordered = (
        with_first_copy(pages, least_bytes)
        .select(key, "page_id", "url", "html", "refers_to")
        .repartitionByRange("key", "page_id")
        .sortWithinPartitions("key", "page_id")
    )
    written = cut_lineage(ordered.mapInArrow(write, "first string, last string, name string")).collect()
    return Archive(folder, sorted((row.first.encode(), row.last.encode(), row.name) for row in written))


def look_up(archive: Archive, keys: DataFrame) -> DataFrame:
    """Every capture of the url keys in column ``key``, each once however often its key is asked for."""
    folder, files = archive.folder, archive.files
    firsts, lasts = [f[0] for f in files], [f[1] for f in files]

    def find_blocks(batches):
        store, path = fs.FileSystem.from_uri(folder)
        name, directory, starts = None, [], []
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                wanted = key.encode()
                for _, _, own in files[bisect_left(lasts, wanted) : bisect_right(firsts, wanted)]:
                    if own != name:
                        with store.open_input_file(f"{path}/{own}.directory") as file:
                            name, directory = own, json.loads(file.read())
                        starts = [entry[0].encode() for entry in directory]
                    # The key's captures may begin in the block before the first that starts with it.
                    first = max(bisect_left(starts, wanted) - 1, 0)
                    for _, offset, length in directory[first : bisect_right(starts, wanted)]:
                        found.append({"name": own, "offset": offset, "length": length, "key": key})
            yield pa.RecordBatch.from_pylist(found, BLOCK_SCHEMA)

    def read_captures(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.to_pylist():
                wanted, captures = set(block["keys"]), []
                with store.open_input_file(f"{path}/{block['name']}.index.gz") as index:
                    entries = json.loads(gzip.decompress(index.read_at(block["length"], block["offset"])))
                with store.open_input_file(f"{path}/{block['name']}.warc.gz") as records:
                    for key, offset, length in entries:
                        if key in wanted:
                            captures.append(parse_record(gzip.decompress(records.read_at(length, offset))))
                yield pa.RecordBatch.from_pylist(captures, CAPTURE_SCHEMA)

    return (
        keys.select("key")
        .distinct()
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_blocks, "name string, offset bigint, length bigint, key string")
        .groupBy("name", "offset", "length")
        .agg(F.collect_list("key").alias("keys"))
        .mapInArrow(
            read_captures,
            "page_id bigint, payload binary, payload_bytes bigint, payload_digest string, record_type string, "
            "refers_to bigint",
        )
    )


BLOCK_SCHEMA = pa.schema([("name", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("key", pa.string())])
CAPTURE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read each one's record back through the index."""
    pages = table(spark, root, "pages")
    archive = write_archive(pages, new_work_dir(spark, "archive"))
    return look_up(archive, pages.select(url_key(F.col("url")).alias("key"))).drop("payload")
