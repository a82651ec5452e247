"""Writing web captures as WARC archives and assembling them again.

A capture is a transaction of three records: the request, the response (or a revisit that points to an earlier equal
payload) and metadata.  Request and metadata name the response by ``WARC-Concurrent-To``; reading groups the records
of an archive by that identifier and returns one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oplabel.sources.storage import new_path, write_snapshot
from oplabel.sources.tables import table_path

CRLF = "\r\n"
MIN_SHARED_BYTES = 1000
FILE_BYTES = 64_000_000
CAPTURE_DATE = "1970-01-01T00:00:00Z"

RECORD = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("type", "record_id", "concurrent_to", "refers_to", "target_uri", "payload_digest", "content")
] + [T.StructField("payload_bytes", T.LongType()), T.StructField("intact", T.BooleanType())])
#: The records that a capture is made of.
PARTS = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}


def _record(kind: Column | str, headers: dict[str, Column], block: Column) -> Column:
    """A whole record as text; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind), *lines,
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit(""), block,
    )


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> None:
    """Write every page as a request, a response or revisit, and a metadata record.

    Of pages with equal payloads of at least 1000 bytes the one with the largest id is the response, and the others
    revisit it.  A null payload is empty; a page without an id is always a response.  Repeated rows are captures of their
    own.  Files stay near 64 MB of text,
    so that a reader can hold one in memory.
    """
    payload = F.coalesce(pages[payload_column].cast("string"), F.lit(""))
    # Written once, so that every record of a row and all references to it carry the same number.
    rows = write_snapshot(pages.select(
        pages[id_column].cast("string").alias("id"), pages[id_column].alias("key"), payload.alias("payload"),
        F.regexp_replace(pages[url_column], r"[\r\n]+", "%0A").alias("url"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload")}), name="pages")
    shared = write_snapshot(
        rows.filter(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.max(F.struct("key", "row")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"),
        name="shared-payloads",
    )
    name = lambda key, row, kind: F.concat(
        F.lit("<urn:capture:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(":"),
        F.col(row).cast("string"), F.lit(f":{kind}>"),
    )
    is_revisit = F.coalesce(F.col("key") < F.col("first.key"), F.lit(False))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.lit(CAPTURE_DATE)}
    capture = name("key", "row", "response")
    status = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("bytes").cast("string"), F.lit(CRLF * 2),
    )
    response = _record(
        F.when(is_revisit, "revisit").otherwise("response"),
        {
            "WARC-Record-ID": capture, **common,
            "WARC-Refers-To": F.when(is_revisit, name("first.key", "first.row", "response")),
            "WARC-Profile": F.when(is_revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "Content-Type": F.lit("application/http;msgtype=response"),
        },
        F.when(is_revisit, status).otherwise(F.concat(status, F.col("payload"))),
    )
    request = _record(
        "request",
        {"WARC-Record-ID": name("key", "row", "request"), "WARC-Concurrent-To": capture, **common,
         "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")),
    )
    metadata = _record(
        "metadata",
        {"WARC-Record-ID": name("key", "row", "metadata"), "WARC-Concurrent-To": capture, **common,
         "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit(CRLF)),
    )
    mean_bytes = rows.agg(F.avg("bytes")).first()[0] or 0
    records = rows.join(shared, "digest", "left").select(F.explode(F.array(request, response, metadata)))
    records.write.option("maxRecordsPerFile", int(3 * FILE_BYTES / (mean_bytes + 1000))).text(
        path, compression="gzip", lineSep=CRLF * 2
    )


def read_digest(header: str | None) -> tuple[str, str] | None:
    """Algorithm and hexadecimal digest of a digest header, which may be in base32; None if there is none to be read."""
    algorithm, _, value = (header or "").strip().partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in hashlib.algorithms_guaranteed or algorithm.startswith("shake"):
        return None
    try:
        digest = bytes.fromhex(value) if len(value) == 2 * hashlib.new(algorithm).digest_size else base64.b32decode(value.upper())
    except ValueError:
        return None
    return algorithm, digest.hex()


def parse_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, read by their content lengths.

    ``intact`` tells whether a response's payload has the digest that its header states; null if that states none.
    """
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = {}
        while line := archive.readline().strip():
            key, _, value = line.decode("utf-8").partition(":")
            headers[key.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        archive.read(len(CRLF * 2))
        kind, digest = headers["warc-type"], read_digest(headers.get("warc-payload-digest"))
        record = {
            "type": kind, "record_id": headers["warc-record-id"], "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
            "payload_digest": digest[1] if digest else None,
        }
        content = block.partition(b"\r\n\r\n")[2] if kind == "response" else block
        if kind == "response":
            record["payload_bytes"] = len(content)
            record["intact"] = hashlib.new(digest[0], content).hexdigest() == digest[1] if digest else None
        if kind == "metadata":
            fields = dict(line.split(b": ", 1) for line in block.splitlines() if b": " in line)
            record["payload_bytes"] = int(fields[b"payload-bytes"]) if b"payload-bytes" in fields else None
        yield record | {"content": content.decode("utf-8", "replace")}


def read_records(spark: SparkSession, path: str, contents: bool = True) -> DataFrame:
    """All records of the gzipped archives in a folder, one row each."""
    arrow = to_arrow_schema(RECORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for record in parse_records(gzip.GzipFile(fileobj=io.BytesIO(file.as_buffer()))):
                    size += len(record["content"])
                    rows.append(record if contents else record | {"content": None})
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def read_captures(spark: SparkSession, path: str, contents: bool = True) -> DataFrame:
    """One nested row per capture: its ``request``, ``response`` and ``metadata`` records.

    A record belongs to the capture that it names in ``WARC-Concurrent-To``, or to that of the record it names there,
    else to its own.  Missing records are null, and records that repeat an identifier count once.  Records of other
    types, such as ``warcinfo``, are no part of a capture.  ``contents=False`` leaves out the text of the records.
    """
    records = read_records(spark, path, contents).filter(F.col("type").isin(*sum(PARTS.values(), [])))
    record = F.struct(*[f.name for f in RECORD])
    pick = lambda name, kinds: F.first(F.when(F.col("type").isin(*kinds), record), ignorenulls=True).alias(name)
    captures = write_snapshot(
        records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*[pick(*part) for part in PARTS.items()]),
        name="captures",
    )
    # Records that name a request or metadata record have formed groups without a response.
    astray = captures.filter("response is null")
    if astray.isEmpty():
        return captures
    named = F.explode(F.array("request.record_id", "metadata.record_id")).alias("named")
    owners = captures.select(F.col("capture_id").alias("owner"), named).filter("named != owner").distinct()
    owned = captures.join(owners, F.col("capture_id") == F.col("named"), "left")
    return owned.groupBy(F.coalesce("owner", "capture_id").alias("capture_id")).agg(
        *[F.first(part, ignorenulls=True).alias(part) for part in PARTS]
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each capture's payload and kind."""
    path = new_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    page = lambda record_id: F.regexp_extract(record_id, r"^<urn:capture:(-?\d*):", 1)
    number = lambda text: F.when(text != "", text.cast("long"))
    return read_captures(spark, path, contents=False).select(
        number(page("capture_id")).alias("page_id"),
        F.coalesce("response.payload_bytes", "metadata.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number(page("response.refers_to")).alias("refers_to"),
    )
