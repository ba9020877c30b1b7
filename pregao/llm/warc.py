"""Archiving web pages as WARC files and reading them back record by record.

Each record is a gzip member of its own. A record's block is an HTTP response:
headers with the payload's length, then the payload. A page whose payload was
stored before (``MIN_SHARED`` bytes or more) becomes a revisit record: headers
only, with the payload's digest and a reference to the page that has it.

The reader is sequential: it inflates one chunk at a time, takes headers up to
the blank line, frames the block by its Content-Length, and checks the block's
and the payload's digest, so it holds one chunk and one record at most.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.staging import stage
from pregao.session import scratch_path
from pregao.sources.tables import read_table

MIN_SHARED = 100
CHUNK = 1 << 18
_PAGE = "urn:page:"
_RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string,"
           " refers_to long, url string, payload binary")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder URI, on any store that all tasks reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """One gzip member holding the page's response or revisit record."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_PAGE}{refers_to}>"
        fields["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                  "identical-payload-digest")
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _members(file: BinaryIO) -> Iterator[Iterable[bytes]]:
    """For each gzip member an iterator of its inflated chunks, which must be used up."""
    rest = file.read(CHUNK)

    def chunks() -> Iterator[bytes]:
        nonlocal rest
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            if not rest and not (rest := file.read(CHUNK)):
                raise ValueError("archive ends inside a record")
            yield inflate.decompress(rest, CHUNK)
            rest = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
    while rest or (rest := file.read(CHUNK)):
        yield chunks()


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record; raises on damage."""
    for member in _members(file):
        data = iter(member)
        buffer = bytearray()
        while b"\r\n\r\n" not in buffer:
            buffer += next(data, b"") or _fail_at_end(data, buffer)
        head, _, tail = bytes(buffer).partition(b"\r\n\r\n")
        fields = _headers(head)
        size = int(fields["content-length"])
        parts, held = [tail], len(tail)
        for chunk in data:
            parts.append(chunk)
            held += len(chunk)
        block = b"".join(parts)
        if held != size + 4 or block[size:] != b"\r\n\r\n":
            raise ValueError(f"{fields['warc-record-id']}: block does not have {size} bytes")
        block = block[:size]
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("warc-block-digest", block)]
        if fields["warc-type"] == "response":
            checks.append(("warc-payload-digest", payload))
        for name, content in checks:
            if fields[name] != f"sha256:{hashlib.sha256(content).hexdigest()}":
                raise ValueError(f"{fields['warc-record-id']}: wrong {name}")
        yield fields, _headers(http), payload


def _fail_at_end(data: Iterator[bytes], buffer: bytearray) -> bytes:
    chunk = next(data, None)
    if chunk is None:
        raise ValueError(f"record without complete headers: {bytes(buffer[:40])!r}")
    return chunk


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as WARC files under ``folder``; returns the files' paths.

    Null html is an empty payload. Of equal payloads the smallest page_id keeps
    the response; rows that repeat that page_id are responses too. A null page_id
    revisits the others' payload, or is a response. Other columns are ignored.
    Files of failed task attempts stay behind unlisted.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    known = stage(rows.where(F.octet_length("html") >= MIN_SHARED).select("page_id", "digest"),
                  "digests")
    firsts = stage(known.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                               F.count("*").alias("n"))
                   .where("n > 1 AND refers_to IS NOT NULL").drop("n"), "first-pages")
    revisits = stage(known.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(
        F.col("refers_to"))).select(F.col("page_id").alias("id"), F.col("digest").alias("sha"),
                                    "refers_to").distinct(), "revisits")
    marked = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("id"))
                       & (F.col("digest") == F.col("sha")), "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, text, digest, refers_to in batch.itertuples(index=False):
                    ids = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
                    out.write(record_bytes(ids[0], url, text.encode(), digest, ids[1]))
                    records += 1
        if records:
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    return stage(marked.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(
        write, "path string, records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the WARC files in column ``path``, each file read by one task."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            folder, _, name = path.rpartition("/")
            system, base = open_folder(folder)
            with system.open_input_stream(f"{base}/{name}", compression=None) as file:
                rows = []
                for fields, http, payload in read_records(file):
                    page, refers = (fields.get(k, "").removeprefix(f"<{_PAGE}").rstrip(">")
                                    for k in ("warc-record-id", "warc-refers-to"))
                    rows.append((int(page) if page else None, int(http["content-length"]),
                                 fields["warc-payload-digest"].removeprefix("sha256:"),
                                 fields["warc-type"], int(refers) if refers else None,
                                 fields["warc-target-uri"], payload))
                    if len(rows) == 200:
                        yield _table(rows)
                        rows = []
                yield _table(rows)

    paths = files.select("path")
    return paths.repartition(max(1, paths.count())).mapInPandas(read, _RECORD)


def _table(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in _RECORD.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def run_page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all stored pages and list what the archives hold."""
    files = write_archives(read_table(spark, root, "pages"), scratch_path(spark, "warc"))
    return read_archives(files).drop("payload", "url")
