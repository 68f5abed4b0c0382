"""Web archives in the WARC format, compressed record by record with a shared Zstandard dictionary.

Small records of one crawl repeat the same markup, which a record compressed
alone cannot exploit.  Each archive therefore carries a dictionary built from
its own records, in a skippable frame at its start, followed by one Zstandard
frame for each record.  A reader can still fetch a single record by its offset.
A payload that was archived before is stored as a revisit record without it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.llm.files import new_file, reading, writing
from autotrove.llm.tables import store
from autotrove.session import scratch_path

# Skippable frame that holds the dictionary: magic number, then the length of the content.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10

# The dictionary of an archive is built from its first records, up to this many bytes; the records wait in memory.
TRAINING_BYTES = 4 << 20
LEVEL = 3

WRITTEN = "path string, offset long, bytes long, record_id long"
READ = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(record_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
            refers_to: int | None, date: str) -> bytes:
    """One WARC record.  Its block is an HTTP response head, and for a response also the payload."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        block += payload or b""
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {date}"]
    if record_id is not None:
        head.append(f"WARC-Record-ID: <urn:record:{record_id}>")
    if url is not None:
        # A line break cannot stand in a header line; a field of our own then keeps the url as it was.
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
        if "\r" in url or "\n" in url:
            head.append("X-Escaped-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:record:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of the samples; where they are too few to train one, their plain bytes serve."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive for each partition; (path, offset, bytes, record_id) of every record.

    ``records`` has record_id, url, payload (binary, null for a revisit),
    payload_bytes, payload_digest and refers_to (null for a response).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["record_id"], _record(row["record_id"], row["url"], row["payload"], row["payload_bytes"],
                                           row["payload_digest"], row["refers_to"], date))
                for batch in batches for i in range(0, batch.num_rows, 64) for row in batch.slice(i, 64).to_pylist())
        waiting: list[tuple[int, bytes]] = []
        held = 0
        for row in rows:
            waiting.append(row)
            held += len(row[1])
            if held >= TRAINING_BYTES:
                break
        if not waiting:
            return
        content = _dictionary([r for _, r in waiting])
        codec = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content))
        path, places = new_file(folder, ".warc.zst"), []
        with writing(path) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            at = 8 + len(content)
            for group in (waiting, rows):
                for record_id, record in group:
                    frame = codec.compress(record)
                    out.write(frame)
                    places.append((at, len(frame), record_id))
                    at += len(frame)
                waiting.clear()
        for i in range(0, len(places), 10_000):
            at, size, ids = zip(*places[i:i + 10_000])
            yield pa.record_batch([pa.array([path] * len(at)), pa.array(at, pa.int64()), pa.array(size, pa.int64()),
                                   pa.array(ids, pa.int64())], ["path", "offset", "bytes", "record_id"])

    return store(records.select("record_id", "url", "payload", "payload_bytes", "payload_digest", "refers_to")
                 .mapInArrow(write, WRITTEN), "archive-index")


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])

    def number(name: str) -> int | None:
        return int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None

    url, escaped = fields.get("WARC-Target-URI"), fields.get("X-Escaped-URI")
    return {"record_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "url": url if escaped is None else escaped.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def read_archives(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records of all archives that ``index`` (from ``write_archives``) names, read from the files alone.

    Every response is checked against its digest; a damaged one is an error.
    """
    schema = READ if payload else READ.removesuffix(", payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(c.split()[0], types[c.split()[1]]) for c in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with reading(path) as file:
                magic, size = struct.unpack("<II", file.read(8))
                if magic != DICTIONARY_FRAME:
                    raise ValueError(f"{path} does not begin with a dictionary")
                codec = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
                rows, held = [], 0
                with codec.stream_reader(file, read_across_frames=True) as stream:
                    for record in _split(stream):
                        row = _parse(record)
                        if row["record_type"] == "response" and _digest(row["payload"]) != row["payload_digest"]:
                            raise ValueError(f"{path}: record {row['record_id']} is damaged")
                        rows.append({c: row[c] for c in names})
                        held += len(record) if payload else 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    # With a number of its own, the shuffle is not merged into one task, however short the paths are.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.select("path").distinct().repartition(tasks, "path").mapInArrow(read, schema)


def _split(stream) -> Iterator[bytes]:
    """The single records of a decompressed archive."""
    data = b""
    while True:
        while (end := data.find(b"\r\n\r\n")) < 0:
            more = stream.read(1 << 18)
            if not more:
                if data:
                    raise ValueError("the archive ends within a record")
                return
            data += more
        length = int(data[:end].rpartition(b"Content-Length: ")[2])
        whole = end + 4 + length + 4
        parts, held = [data], len(data)
        while held < whole:
            more = stream.read(max(1 << 18, whole - held))
            if not more:
                raise ValueError("the archive ends within a record")
            parts.append(more)
            held += len(more)
        data = b"".join(parts)
        yield data[:whole]
        data = data[whole:]


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", smallest_revisit: int = 0) -> DataFrame:
    """Write every page to archives under ``folder``; returns their index.

    Of pages with the same payload of at least ``smallest_revisit`` bytes, that
    with the least id is stored whole and the others as revisits of it.  A null
    page has an empty payload, a null url no target line.  Pages without an id
    are stored whole.  Rows that repeat an id are stored as often as they
    occur, the least id's whole.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).alias("url"),
                         F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumns({"sha": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = (pages.where(F.col("payload_bytes") >= smallest_revisit).groupBy("sha")
                .agg(F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    first = F.when(F.col("record_id") != F.col("first"), F.col("first"))
    records = pages.join(repeated.select("sha", "first"), "sha", "left").select(
        "record_id", "url", F.when(first.isNull(), F.col("payload")).alias("payload"), "payload_bytes",
        _base32(F.col("sha")).alias("payload_digest"), first.alias("refers_to"))
    return write_archives(records, folder)


def _base32(hexadecimal):
    """Base32 of a SHA-1 in hexadecimal: 5 hexadecimal digits (20 bits) make 4 letters."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = []
    for i in range(0, 40, 5):
        bits = F.conv(F.substring(hexadecimal, i + 1, 5), 16, 10).cast("int")
        parts += [F.substring(F.lit(letters), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + F.lit(1), F.lit(1))
                  for shift in (15, 10, 5, 0)]
    return F.concat(*parts)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as the archives hold them."""
    index = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_path(spark, "archives"))
    return read_archives(index, payload=False).withColumnRenamed("record_id", "page_id").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
