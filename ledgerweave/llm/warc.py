"""Web archives: writing captures as WARC files, their index in global order, and reading back.

Each task writes archive files and, for each, a run of index entries sorted by URL key and
time. The runs are dealt by ranges of (URL key, time, page), and each range merges its slices of
all runs with a loser tree, which gives every URL's capture history in one global order. Each
capture gets its place in that history, and the records are read back with it.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.llm.frames import ARROW, settled, shared_folder

RECORDS = 20_000  # of an archive file, and so entries of a sorted run
BYTES = 256 << 20  # after which an archive file ends
CAPTURES = 100_000  # merged by one task
SMALLEST = 100  # bytes of a payload from which repeats are stored as revisits

INDEX = {"url_key": "string", "captured": "string", "page_id": "bigint", "file": "string", "offset": "bigint",
         "length": "bigint"}
HISTORY = INDEX | {"capture": "bigint"}
RECORD = {"page_id": "bigint", "url_key": "string", "captured": "string", "payload_bytes": "bigint",
          "payload_digest": "string", "record_type": "string", "refers_to": "bigint", "capture": "bigint"}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{n} {k}" for n, k in columns.items())


def batch(columns: dict[str, str], rows: list[tuple]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.record_batch([pa.array(v, ARROW[k]) for v, k in zip(values, columns.values())], names=list(columns))


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a site's pages sort together; no scheme or fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").strip().lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path.lower()


def place(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI that Spark writes with one slash after its scheme."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record(page_id: int, url: str | None, captured: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit that has no payload of its own."""
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Date", captured), ("WARC-Target-URI", quote(url or "", safe="%/:?#[]@!$&'()*+,;=~")),
            ("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", str(len(payload)))]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    pack = zlib.compressobj(3, wbits=31)
    return pack.compress(text.encode() + block + b"\r\n\r\n") + pack.flush()


def parse(member: bytes, key: str) -> tuple:
    """The fields of RECORD but the last, from one gzip member; a response's digest is taken from its payload."""
    raw = zlib.decompress(member, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    if fields["WARC-Type"] == "revisit":
        return (page("WARC-Record-ID"), key, fields["WARC-Date"], int(fields["X-Payload-Length"]),
                fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", page("WARC-Refers-To"))
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return (page("WARC-Record-ID"), key, fields["WARC-Date"], len(payload), sha256(payload).hexdigest(), "response", None)


def write_runs(batches, folder: str) -> Iterator[pa.RecordBatch]:
    """Writes a task's pages to archive files and returns each file's sorted index run.

    File names are new for every attempt of a task, and only the successful attempt's entries
    are returned, so files of lost executors are never read.
    """
    store, path = place(folder)
    out, name, at, run = None, "", 0, []

    def ended():
        out.close()
        run.sort()
        return batch(INDEX, run)

    for b in batches:
        for start in range(0, b.num_rows, 500):
            columns = b.slice(start, 500).to_pydict()
            for page, url, html, captured, digest, refers in zip(*(columns[c] for c in (
                    "page_id", "url", "html", "captured", "digest", "refers_to"))):
                if out is None:
                    name, at, run = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, []
                    out = store.open_output_stream(name, compression=None)
                member = record(page, url, captured, html.encode(), digest, refers)
                out.write(member)
                run.append((url_key(url), captured, page, f"{folder}/{name.rpartition('/')[2]}", at, len(member)))
                at += len(member)
                if len(run) >= RECORDS or at >= BYTES:
                    yield ended()
                    out = None
    if out is not None:
        yield ended()


class LoserTree:
    """Merges sorted runs. Inner nodes keep the loser of the match played there, so that the
    next entry costs one match per level."""

    def __init__(self, runs: list[Iterator]):
        self.runs, self.size = runs, max(len(runs), 1)
        self.head = [next(r, None) for r in runs] or [None]
        self.loser = [-1] * self.size
        for leaf in range(self.size):
            self.play(leaf)

    def beats(self, a: int, b: int) -> bool:
        x, y = self.head[a], self.head[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def play(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node > 0:
            other = self.loser[node]
            if other < 0:  # nobody has come here yet: wait for an opponent
                self.loser[node] = winner
                return
            if self.beats(other, winner):
                self.loser[node], winner = winner, other
            node //= 2
        self.loser[0] = winner

    def __iter__(self):
        while (entry := self.head[winner := self.loser[0]]) is not None:
            yield entry
            self.head[winner] = next(self.runs[winner], None)
            self.play(winner)


def merge_runs(batches) -> Iterator[pa.RecordBatch]:
    """Merges one range's slices of the runs, and numbers each URL's captures in the range from 1.
    A run's entries share their file."""
    runs: dict[str, list[tuple]] = {}
    for b in batches:
        for entry in zip(*(b.column(c).to_pylist() for c in INDEX)):
            runs.setdefault(entry[3], []).append(entry)
    for run in runs.values():
        run.sort()  # already in order unless the shuffle delivered parts of a run out of turn
    merged, url, capture = [], None, 0
    for entry in LoserTree([iter(r) for r in runs.values()]):
        capture = capture + 1 if entry[0] == url else 1
        url = entry[0]
        merged.append((*entry, capture))
        if len(merged) == 10_000:
            yield batch(HISTORY, merged)
            merged = []
    if merged:
        yield batch(HISTORY, merged)


def write_archives(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", time_col: str | None = None) -> DataFrame:
    """Writes a record per page below the shared folder; returns the index of all capture runs.

    The payload is the page's html in UTF-8 (null: empty). Of equal payloads of at least 100
    bytes, the one with the smallest page id is stored and the others refer to it. The time is
    ``time_col`` (text in WARC form; null: ``captured``) or ``captured`` for all.
    """
    time = F.coalesce(F.col(time_col), F.lit(captured)) if time_col else F.lit(captured)
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"), time.alias("captured")) \
        .withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    # Few payloads repeat, so the table of first copies is written and its size known before the join.
    firsts = f"{shared_folder(pages.sparkSession)}/first-copies-{uuid.uuid4().hex}"
    rows.filter(F.octet_length("html") >= SMALLEST).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")) \
        .filter("n > 1").select("digest", "first").write.parquet(firsts)
    known = pages.sparkSession.read.parquet(firsts)
    ready = rows.join(known, "digest", "left").select(
        "page_id", "url", "html", "captured", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    folder = f"{shared_folder(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    store, path = place(folder)
    store.create_dir(path)
    return settled(ready.mapInArrow(lambda it: write_runs(it, folder), ddl(INDEX)))


def capture_history(runs: DataFrame, most: int = CAPTURES) -> DataFrame:
    """The index entries of all runs in global order of URL key, time and page, as merged and
    written once to the shared folder. ``capture`` is the place in the URL's history, from 1.

    About ``most`` entries are merged by one task, so a URL with many captures has several tasks.
    """
    parts = -(-runs.count() // most) or 1
    merged = settled(runs.repartitionByRange(parts, "url_key", "captured", "page_id").mapInArrow(merge_runs, ddl(HISTORY))
                     .withColumn("part", F.spark_partition_id()))
    # Only the URL that a range begins with can have captures in earlier ranges.
    begun = merged.groupBy("part").agg(F.min("url_key").alias("url_key")).select("url_key").distinct()
    earlier = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = merged.join(F.broadcast(begun), "url_key").groupBy("url_key", "part").agg(F.max("capture").alias("n")) \
        .select("url_key", "part", F.sum("n").over(earlier).alias("before"))
    return merged.join(F.broadcast(before), ["url_key", "part"], "left") \
        .select(*INDEX, (F.col("capture") + F.coalesce("before", F.lit(0))).alias("capture"))


def read_records(history: DataFrame) -> DataFrame:
    """Reads the records of a capture history, each archive file by one task from front to back."""
    def read(batches):
        name, source = None, None
        for b in batches:
            rows = []
            for file, offset, length, key, capture in zip(*(b.column(c).to_pylist() for c in (
                    "file", "offset", "length", "url_key", "capture"))):
                if file != name:
                    if source:
                        source.close()
                    store, path = place(file)
                    name, source = file, store.open_input_file(path)
                rows.append((*parse(source.read_at(length, offset), key), capture))
            yield batch(RECORD, rows)
        if source:
            source.close()

    return history.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, ddl(RECORD))
