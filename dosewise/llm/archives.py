"""Web archives with a two-level capture index: compressed blocks of sorted keys and a sparse directory."""

from __future__ import annotations

import hashlib
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.tables import filesystem, new_folder, unique_name
from dosewise.storage import stored

# Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
# Index lines in a compressed block; the directory has one key a block.
BLOCK_LINES = 512
# Captures of one archive that lie closer than this are fetched in one read.
READ_GAP = 1 << 20


def url_key(url: str | None) -> str:
    """Sort key of an address: host labels from the last to the first, then path and query.

    Pages of a host, and hosts of a domain, so sort together. Scheme, ``www.``,
    port and fragment do not count. An address without a host keeps its text.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").replace("\n", "%0A")
    if not host:
        return (url or "").replace("\n", "%0A")
    host = host.removeprefix("www.")
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return (",".join(reversed(host.split("."))) + ")" + rest).replace("\n", "%0A")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as its own gzip member, so that it can be read alone."""
    revisit = refers_to is not None
    line = lambda name, value: f"{name}: {value}\r\n"
    address = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = "WARC/1.1\r\n" + line("WARC-Type", "revisit" if revisit else "response")
    head += line("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>") + line("WARC-Target-URI", address)
    head += line("WARC-Payload-Digest", f"sha1:{digest}") + line("WARC-Payload-Length", len(payload))
    if revisit:
        head += line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head += line("WARC-Refers-To", f"<urn:page:{refers_to}>")
    body = b"" if revisit else payload
    head += line("Content-Type", "text/html; charset=utf-8") + line("Content-Length", len(body))
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + b"\r\n" + body + b"\r\n\r\n") + pack.flush()


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of a compressed record."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one archive per task into ``folder``; returns where each capture lies.

    ``pages`` has page_id, url, payload, digest and refers_to. File names are unique
    to a task attempt and the returned table is stored before anyone reads it, so
    files of lost or repeated attempts are never referred to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        name, at, out = unique_name(".warc.gz"), 0, None
        for batch in batches:
            rows = []
            out = out or fs.open_output_stream(f"{path}/{name}", compression=None)
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                data = _record(page_id, url, (html or "").encode(), digest, refers_to)
                out.write(data)
                rows.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
            if rows:
                key, ids, names, starts, sizes = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.string()), pa.array(ids, pa.int64()), pa.array(names, pa.string()),
                     pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                    names=["url_key", "page_id", "archive", "start", "size"])
        if out:
            out.close()

    return stored(pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(
        run, "url_key string, page_id long, archive string, start long, size long"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Writes the sorted index; returns its files, each with its first and last key.

    A file holds compressed blocks of index lines, then the sparse directory (first
    key, start and size of each block), then the directory's place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory, at, out, last = [], 0, None, ""
        fs, path = filesystem(folder)
        name = unique_name(".index")

        def block(own: list[str]) -> None:
            nonlocal at
            data = zlib.compress("\n".join(own).encode(), 6)
            out.write(data)
            directory.append(f"{own[0].split('\t', 1)[0]}\t{at}\t{len(data)}")
            at += len(data)

        for batch in batches:
            for key, page_id, archive, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or fs.open_output_stream(f"{path}/{name}", compression=None)
                key = last = key.replace("\t", "%09")
                lines.append(f"{key}\t{'' if page_id is None else page_id}\t{archive}\t{start}\t{size}")
                if len(lines) == BLOCK_LINES:
                    block(lines)
                    lines = []
        if lines:
            block(lines)
        if out:
            data = zlib.compress("\n".join(directory).encode(), 6)
            out.write(data + struct.pack("<QQ", at, len(data)))
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"index": [name], "first_key": [directory[0].split("\t", 1)[0]], "last_key": [last]})

    order = ["url_key", "page_id", "archive", "start"]
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(captures.select(*order, "size").repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .mapInArrow(run, "index string, first_key string, last_key string"), "index-files")


class IndexFile:
    """One index file: binary search in its directory, then in a block."""

    def __init__(self, fs, path: str):
        self.file = fs.open_input_file(path)
        end = self.file.size()
        at, size = struct.unpack("<QQ", self.file.read_at(16, end - 16))
        rows = [x.split("\t") for x in zlib.decompress(self.file.read_at(size, at)).decode().split("\n")]
        self.keys = [r[0] for r in rows]
        self.places = [(int(r[1]), int(r[2])) for r in rows]

    def blocks(self, key: str) -> list[tuple[int, int]]:
        """Start and size of every block that can hold the key."""
        # The block before the first one that starts with the key may end with it.
        return self.places[max(bisect_left(self.keys, key) - 1, 0): bisect_right(self.keys, key)]


def index_blocks(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Index blocks that can hold the keys in ``keys`` (url_key): url_key, index, start, size.

    Keys are looked up once however often they are asked for. The driver holds one
    range of keys per index file, so its list grows with the number of tasks that
    wrote the index and not with the captures.
    """
    files = sorted((r.first_key, r.last_key, r["index"]) for r in index.collect())
    shared = keys.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        files, open_files = shared.value, {}
        lasts = [f[1] for f in files]
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                # Files are sorted and do not overlap but for a key that several of them share.
                i = bisect_left(lasts, key)
                while i < len(files) and files[i][0] <= key:
                    if i not in open_files:
                        if len(open_files) > 4:
                            open_files.clear()
                        open_files[i] = IndexFile(fs, f"{path}/{files[i][2]}")
                    rows += [(key, files[i][2], *place) for place in open_files[i].blocks(key)]
                    i += 1
            kinds = pa.string(), pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=["url_key", "index", "start", "size"])

    return (keys.select(F.replace("url_key", F.lit("\t"), F.lit("%09")).alias("url_key")).distinct()
            .repartitionByRange("url_key").sortWithinPartitions("url_key")
            .mapInArrow(run, "url_key string, index string, start long, size long"))


def find_captures(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Captures of every key in ``keys`` (url_key): page_id, archive, start, size.

    The directories of the index files tell which blocks a key can be in. The blocks
    are then dealt to tasks by their place, so the captures of one address, however
    many, are read by as many tasks as their blocks fill, one block at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        name = file = place = None
        for batch in batches:
            rows = []
            for key, index_name, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if index_name != name:
                    name, file, place = index_name, fs.open_input_file(f"{path}/{index_name}"), None
                if start != place:  # sorted requests read each block once
                    place = start
                    lines = [x.split("\t") for x in zlib.decompress(file.read_at(size, start)).decode().split("\n")]
                    held = [x[0] for x in lines]
                rows += lines[bisect_left(held, key): bisect_right(held, key)]
                if len(rows) >= _SENT_ROWS:
                    yield _found(rows)
                    rows = []
            yield _found(rows)

    return (index_blocks(keys, index, folder).repartitionByRange("index", "start")
            .sortWithinPartitions("index", "start", "url_key")
            .mapInArrow(run, "page_id long, archive string, start long, size long"))


# Captures that a task hands on at once.
_SENT_ROWS = 8192


def _found(lines: list[list[str]]) -> pa.RecordBatch:
    """Index lines (key, page_id, archive, start, size) as a batch without their keys."""
    return pa.RecordBatch.from_arrays(
        [pa.array([int(x[1]) if x[1] else None for x in lines], pa.int64()), pa.array([x[2] for x in lines], pa.string()),
         pa.array([int(x[3]) for x in lines], pa.int64()), pa.array([int(x[4]) for x in lines], pa.int64())],
        names=["page_id", "archive", "start", "size"])


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Reads the records of ``captures``; neighbouring ones are fetched in one range read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        name = file = None
        held, first = b"", 0
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            rows = []
            for i, (archive, start, size) in enumerate(places):
                if archive != name:
                    name, file, held, first = archive, fs.open_input_file(f"{path}/{archive}"), b"", 0
                if start + size > first + len(held) or start < first:
                    end, j = start + size, i + 1
                    while j < len(places) and places[j][0] == name and places[j][1] <= end + 4096 and end - start < READ_GAP:
                        end, j = places[j][1] + places[j][2], j + 1
                    held, first = file.read_at(end - start, start), start
                fields, body = read_record(held[start - first: start - first + size])
                number = lambda f: int(x) if (x := fields.get(f, "").removeprefix("<urn:page:").removesuffix(">")) else None
                revisit = fields["WARC-Type"] == "revisit"
                rows.append((number("WARC-Record-ID"),
                             int(fields["WARC-Payload-Length"]) if revisit else len(body),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(body).hexdigest(),
                             fields["WARC-Type"], number("WARC-Refers-To"), fields["WARC-Target-URI"]))
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=[x.split()[0] for x in _CAPTURED.split(", ")])

    return (captures.select("archive", "start", "size").repartitionByRange("archive", "start")
            .sortWithinPartitions("archive", "start").mapInArrow(run, _CAPTURED))


_CAPTURED = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def with_originals(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Adds digest and refers_to: the largest page_id with the same payload, null for that page itself.

    Payloads below ``least`` bytes, and those that occur once, refer to nothing. If
    all pages of a payload lack an id, none refers to another.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    large: Column = F.octet_length("html") >= least
    copies = (pages.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "original"))
    return pages.join(copies, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archives every row of ``pages`` and reads all records back through the index.

    A null html is an empty payload and a null url an empty address. Rows that
    repeat the largest page_id of a payload are all responses.
    """
    folder = new_folder(pages.sparkSession, "archive")
    captures = write_archives(with_originals(pages), folder)
    index = write_index(captures, folder)
    return read_captures(find_captures(captures.select("url_key"), index, folder), folder)
