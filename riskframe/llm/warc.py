"""Web archives in WARC format that store each distinct page content once.

Only headers travel to find repeated contents: pages are grouped by the digest
of their payload, and all but one page of a group become ``revisit`` records,
which point to the ``response`` record that has the content.  Spark's text
writer and reader handle the files, so archives can lie on any storage that
Spark reaches; records end with the blank lines that the reader splits at.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import new_folder, read_table

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, page_id long, url string, record_type string, payload_digest string, refers_to string, payload_bytes long"
#: Records are handed on in parts of about this many bytes.
PART_BYTES = 1 << 24


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as archives write it."""
    fives = [F.substring(F.sha1(payload), 1 + 5 * i, 5) for i in range(8)]
    digits = F.concat(*[F.lpad(F.conv(five, 16, 32), 4, "0") for five in fives])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column, digest: Column) -> Column:
    """The same name for the same page and content in every run."""
    h = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages that repeat the content of another one: ``page_id``, ``digest`` and ``original``, the page that keeps it.

    Of pages with equal ``digest`` and at least ``min_bytes``, the one with the largest id keeps the content.
    """
    repeated = headers.where(F.col("payload_bytes") >= min_bytes).select("page_id", "digest")
    kept = repeated.groupBy("digest").agg(F.max("page_id").alias("original"))
    return repeated.join(kept, "digest").where("page_id < original").distinct()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzip files below ``path``.

    Null html is an empty page; white space in urls is written as ``%20``.
    Rows without ``page_id``, and repeated rows of the page that keeps a
    content, are each stored whole.  Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"))
    binary = F.col("html").cast("binary")
    pages = pages.withColumns({"digest": base32_sha1(binary), "payload_bytes": F.octet_length("html")})
    found = pages.join(revisits(pages.drop("html", "url"), min_bytes), ["page_id", "digest"], "left")

    again = F.col("original").isNotNull()
    block = F.concat(F.lit(HTTP + END), F.when(again, "").otherwise(F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    header = F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("page_id"), F.col("digest"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(field("WARC-Refers-To", record_id(F.col("original"), F.col("digest"))), field("WARC-Profile", F.lit(SAME_PAYLOAD))))
        .otherwise(""),
        F.coalesce(field("Page-ID", F.col("page_id").cast("string")), F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    found.select(F.concat(header, F.lit(END), block).alias("value")).write.text(path, compression="gzip", lineSep=END)


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from whole files split at every blank line.

    Blocks may have blank lines of their own, so their length decides where they end.
    """
    end = END.encode()
    held, size, fields, length = [], 0, None, 0
    for piece in pieces:
        held += piece, end
        size += len(piece) + len(end)
        while size >= length + len(end):
            data = b"".join(held)
            if fields is None:
                data = data.lstrip(b"\r\n")
                head, found, data = data.partition(end)
                if found:
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    length = int(fields["Content-Length"])
            else:
                yield fields, data[:length]
                data, fields, length = data[length + len(end) :], None, 0
            held, size = [data], len(data)
            if not data:
                break


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives below ``path``: its headers, the size of its own payload and, if wanted, the ``payload``.

    A gzip file is read by one task, one record at a time.
    """
    schema = RECORDS + (", payload binary" if payloads else "")
    names = [column.split()[0] for column in schema.split(", ")]
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names)

        rows, size = [], 0
        for fields, block in parse_records(piece.as_py() for batch in batches for piece in batch["value"]):
            payload = block.partition(END.encode())[2]
            page_id = fields.get("Page-ID")
            row = (
                fields["WARC-Record-ID"], page_id and int(page_id), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To"), len(payload), payload,
            )
            rows.append(row[: len(names)])
            size += len(payload) + 500
            if size >= PART_BYTES:
                yield part()
                rows, size = [], 0
        if rows:
            yield part()

    lines = spark.read.text(path, lineSep=END)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(read, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the content of the response that it points to, and that page's id as ``original_page_id``.

    ``records`` are those of :func:`read_archives`.  A revisit whose response
    isn't among them keeps its own, empty content and has no original.
    """
    content = [c for c in ("payload_bytes", "payload") if c in records.columns]
    originals = records.where("record_type = 'response'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original_page_id"), *[F.col(c).alias(f"original_{c}") for c in content]
    )
    found = records.join(originals, "refers_to", "left")
    filled = {c: F.coalesce(f"original_{c}", c) for c in content}
    return found.withColumns(filled).select(*records.columns, "original_page_id")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list what the archives hold per page."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    found = resolve_revisits(read_archives(spark, path, payloads=False))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page_id").alias("refers_to"))
