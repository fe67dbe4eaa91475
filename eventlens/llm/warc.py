"""Write web pages as sharded WARC archives, and read them back.

Records are sorted by page id within ranges of ids.  A range is written to
files that are closed once they reach a compressed size.  Headers and digests
are made anew from the payload.  A file is written under a temporary name and
renamed when it is complete; a manifest then lists the finished files.  The
archive is what the manifest lists, so a lost executor leaves at most files
that no one reads.  A repeated task writes the same bytes under the same name.

Of large equal payloads only one is stored, as a response.  The other pages
are revisit records that refer to it.

Rows with unusual content:

* null html is an empty payload; a page without a url gets a urn of its id;
* white space and control characters in a url are percent-encoded;
* repeated rows are written as often as they occur, and so are different pages
  with the same id; rows without an id fail;
* an empty table gives an empty manifest and no file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "file string, records long, bytes long, sha256 string"
DATE = "1970-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_name(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with its headers, uncompressed."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP if refers_to is not None else HTTP + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{page_id}'}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"Page-ID: {page_id}",
        f"Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_name(refers_to)}",
                  f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload another page stores."""
    large = pages.where(F.octet_length("html") >= least_bytes).select(
        "page_id", F.unhex(F.sha1("html")).alias("digest")
    )
    stored = large.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")
    ).where("least < refers_to").drop("least")
    return large.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")


def write(pages: DataFrame, folder: str, roll_bytes: int = 64 << 20, least_bytes: int = 1000,
          date: str = DATE, level: int = 6) -> None:
    """Write ``page_id, url, html`` below ``folder``; payloads under ``least_bytes`` are all stored."""
    spark = pages.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    steps = F.array(*(F.lit((n + 1) / shards) for n in range(shards - 1))) if shards > 1 else F.array(F.lit(1.0))
    cuts = pages.agg(F.percentile_approx("page_id", steps, F.lit(10_000))).first()[0] or []
    shard = F.size(F.filter(F.lit(sorted(set(cuts))), lambda cut: cut < F.col("page_id")))
    # The note that a payload of a page is stored elsewhere travels as a row of its own and sorts
    # before the page.  It names the payload, as pages that share an id may differ.
    rows = pages.unionByName(revisits(pages, least_bytes), allowMissingColumns=True)
    rows = rows.withColumn("shard", shard).repartitionById(shards, F.col("shard"))
    rows = rows.sortWithinPartitions("shard", "page_id", F.desc_nulls_last("refers_to"), "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done: list[tuple] = []
        out = name = temporary = digest = noted = current = None
        notes: dict[bytes, int] = {}
        number = records = size = 0

        def close() -> None:
            nonlocal out
            if out:
                out.close()
                store.move(temporary, f"{root}/{name}")
                done.append((name, records, size, digest.hexdigest()))
            out = None

        try:
            for batch in batches:
                for page_id, url, html, refers_to, part, payload_digest in zip(*batch.columns, strict=True):
                    page = page_id.as_py()
                    if refers_to.is_valid:
                        if page != noted:
                            noted, notes = page, {}
                        notes[payload_digest.as_py()] = refers_to.as_py()
                        continue
                    if part.as_py() != current or size >= roll_bytes:
                        close()
                        number = number + 1 if part.as_py() == current else 0
                        current = part.as_py()
                        name = f"pages-{current:06d}-{number:05d}.warc.gz"
                        temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                        out, digest = store.open_output_stream(temporary, compression=None), hashlib.sha256()
                        records = size = 0
                    payload = html.as_py().encode()
                    other = notes.get(hashlib.sha1(payload).digest()) if page == noted else None
                    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                    packed = packer.compress(record(page, url.as_py(), payload, other, date))
                    packed += packer.flush()
                    out.write(packed)
                    digest.update(packed)
                    records, size = records + 1, size + len(packed)
            close()
        finally:
            if out:
                out.close()
                store.delete_file(temporary)
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*done, strict=True) if done else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["file", "records", "bytes", "sha256"],
        )

    rows.select("page_id", "url", "html", "refers_to", "shard", "digest").mapInArrow(run, MANIFEST).write.parquet(
        f"{folder}/manifest"
    )


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, one at a time."""
    unpacker, raw, left = zlib.decompressobj(31), bytearray(), b""
    while True:
        left = left or stream.read(1 << 20)
        if not left:
            if raw:
                raise ValueError("the archive ends inside a record")
            return
        raw += unpacker.decompress(left)
        left = unpacker.unused_data
        if unpacker.eof:
            head, _, rest = bytes(raw).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]
            unpacker, raw = zlib.decompressobj(31), bytearray()


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record that the manifest lists, with its payload; digests are verified.

    A revisit has no payload of its own, and the length and digest of the full one.
    """
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file").repartition(shards, "file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
            names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names
            )

        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for headers, block in records(stream):
                        digest = base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
                        payload = None
                        if headers["WARC-Type"] == "response":
                            payload = block[block.index(b"\r\n\r\n") + 4:]
                            if hashlib.sha1(payload).hexdigest() != digest:
                                raise ValueError(f"{file}: wrong digest of page {headers['Page-ID']}")
                        other = headers.get("Refers-To-Page-ID")
                        rows.append((
                            int(headers["Page-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                            int(headers["Payload-Length"]), digest, int(other) if other else None, payload,
                        ))
                        size += len(block)
                        if size > 8 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.mapInArrow(
        run,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary",
    )
