"""WARC archives of web pages, and one capture index merged from all of them.

Spark's text writer writes the archives: a record is a line, and the two line breaks that end a
WARC record are the line separator. Pages whose payload another page has already become
revisit records without a payload.

Every archive that is read back yields a run: its captures, sorted by URL key and time. Runs are
cut at common borders, and each range is merged from its slices of all runs by a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm.storage import stored

END_OF_RECORD = "\r\n\r\n"
#: Records per archive file, so that a file fits a task's memory.
RECORDS_PER_FILE = 4_000

CAPTURES = pa.schema(
    [
        ("run", pa.string()),
        ("place", pa.int64()),
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
    ]
)
_CAPTURES_SQL = (
    "run string, place long, url_key string, captured_at string, page_id long, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long, url string"
)


def url_key(url: str) -> str:
    """Host names in reverse order, then path and query, so that a site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path.lower()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, date: str, response: int | None) -> str:
    """One record without its closing line breaks; ``response``: the page that it revisits."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = payload if response is None else b""
    head = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if response is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{response}>")
    head += [
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(body)}",
    ]
    return "\r\n".join(head) + "\r\n\r\n" + http + body.decode()


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the largest id
    holds the payload and the others revisit it. A null html is an empty payload. ``date`` is the
    time of capture of pages without a ``captured_at`` column (text in the same form).
    """
    date_of = F.coalesce("captured_at", F.lit(date)) if "captured_at" in pages.columns else F.lit(date)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), date_of.alias("date"))
    rows = rows.withColumn("sha", F.sha1("html"))
    large = rows.filter(F.octet_length("html") >= revisit_from)
    shared = large.groupBy("sha").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    shared = stored(shared.select("sha", "holder"), "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                holder = None if row["holder"] == row["page_id"] else row["holder"]
                text = _record(row["page_id"], row["url"], row["html"].encode(), row["date"], holder)
                yield pa.RecordBatch.from_arrays([pa.array([text])], ["value"])

    records = rows.join(shared, "sha", "left").drop("sha").mapInArrow(write, "value string")
    (
        records.write.option("lineSep", END_OF_RECORD)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _page(urn: str | None) -> int | None:
    """The page id in a record's name; records that other tools wrote have none."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record, found by its stated length.

    A gzipped archive can be one member or, as most tools write it, one per record. Records are
    unpacked one at a time. An archive that ends inside a record is an error.
    """
    data = io.BytesIO(archive)
    data = gzip.GzipFile(fileobj=data) if archive[:2] == b"\x1f\x8b" else data
    while version := data.readline():
        if not version.strip():
            continue  # between records
        headers = {}
        while line := data.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        content = data.read(size)
        if len(content) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        yield headers, content


def _capture(headers: dict[str, str], content: bytes) -> dict | None:
    """What the index says of a response or revisit record; others, like requests, have no capture.

    A response whose payload doesn't fit its SHA-1 digest is an error, unless the payload was sent in
    chunks, which the digest leaves out.
    """
    kind = headers["warc-type"]
    if kind not in ("response", "revisit"):
        return None
    head, _, payload = content.partition(b"\r\n\r\n")
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if kind == "response":
        chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", head)
        if algorithm.lower() != "sha1" or not chunked:
            if algorithm.lower() == "sha1" and digest.upper() != _digest(payload):
                raise ValueError(f"damaged payload in record {headers.get('warc-record-id')}")
            digest = _digest(payload)
    url = headers.get("warc-target-uri", "").strip("<>")
    return {
        "url_key": url_key(url),
        "captured_at": headers["warc-date"],
        "page_id": _page(headers.get("warc-record-id")),
        "record_type": kind,
        "payload_bytes": int(size[1]) if size else len(payload),
        "payload_digest": digest.upper(),
        "refers_to": _page(headers.get("warc-refers-to")),
        "url": url if "warc-target-uri" in headers else None,
    }


def capture_order(capture: dict) -> tuple:
    page = capture["page_id"]
    return capture["url_key"].encode(), capture["captured_at"], page is not None, page or 0


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives below ``path``; those of one archive are a sorted run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                captures = [c for record in read_records(content.as_py()) if (c := _capture(*record))]
                run = sorted(captures, key=capture_order)
                rows = [{"run": name.as_py(), "place": i, **c} for i, c in enumerate(run)]
                yield pa.RecordBatch.from_pylist(rows, schema=CAPTURES)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, _CAPTURES_SQL)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match.

    Taking the winner replays only the matches on its path to the root.
    """
    size = len(runs)
    feeds = [iter(run) for run in runs]
    heads: list[tuple | None] = []
    current: list[dict | None] = []
    for feed in feeds:
        first = next(feed, None)
        current.append(first)
        heads.append(None if first is None else capture_order(first))

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and heads[a] is not None
        return (heads[a], a) < (heads[b], b)

    losers = [-1] * max(size, 1)

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1) if size > 1 else 0
    while size and heads[winner] is not None:
        yield current[winner]
        current[winner] = next(feeds[winner], None)
        heads[winner] = None if current[winner] is None else capture_order(current[winner])
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in one global order of URL key, time and page id.

    Borders between ranges include the page id, so a URL that was captured very often is spread
    over tasks. Rows come out ordered within partitions, and partitions are in order.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                slices.setdefault(row["run"], []).append(row)
        ordered, out = merge_runs(list(slices.values())), []
        for row in ordered:
            out.append(row)
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out, schema=CAPTURES)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=CAPTURES)

    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id")
    return ranges.sortWithinPartitions("run", "place").mapInArrow(merge, _CAPTURES_SQL).drop("run", "place")
