"""Converts ARC web archives, versions 1 and 2, to WARC.

An ARC record is a header line with the fields that the file's first record
declares, followed by as many bytes as the line says.  WARC also wants record
ids, types and digests, which are derived here.  A payload that occurs several
times is stored once; the other captures become revisits that refer to it.

Three passes: index the records and their digests, choose the capture that
keeps each payload, then write.  Only the index is shuffled, never a payload.
Every archive and every record is read as a stream of gzip members or plain
bytes, so a task holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.files import create, locate
from leadlens.sources.scratch import new_folder, stage

#: Header fields, named as the first record of an ARC file declares them.
FIELDS = {
    "1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    "2": ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"),
}
READ_BYTES = 1 << 20
INDEX = ("archive string, position long, record_id string, uri string, date string, digest string, "
         "payload_bytes long, rank long")
RECORDS = ("record_id string, record_type string, uri string, date string, http_header string, payload_bytes long, "
           "payload_digest string, refers_to string")


class Source:
    """Reads an archive from start to end; it may be plain or gzip-compressed by record."""

    def __init__(self, path: str):
        system, inner = locate(path)
        self.file = system.open_input_file(inner)
        self.packed = self.file.read(2) == b"\x1f\x8b"
        self.file.seek(0)
        self.held, self.raw, self.unpacker = b"", b"", None

    def _more(self) -> bool:
        """Add to the held bytes; a new gzip member starts only when the last is used up."""
        if not self.packed:
            data = self.file.read(READ_BYTES)
            self.held += data
            return bool(data)
        if self.unpacker is None or self.unpacker.eof:
            if self.held:
                return False
            self.unpacker = zlib.decompressobj(31)
        self.raw = self.raw or self.file.read(READ_BYTES)
        if not self.raw:
            return False
        self.held += self.unpacker.decompress(self.raw)
        self.raw = self.unpacker.unused_data if self.unpacker.eof else b""
        return True

    def position(self) -> int:
        """Where the next record starts: a gzip member, or a byte of a plain file."""
        while self.packed and self.unpacker and not self.unpacker.eof and not self.held and self._more():
            pass
        return self.file.tell() - len(self.raw if self.packed else self.held)

    def line(self) -> bytes:
        while b"\n" not in self.held and self._more():
            pass
        line, mark, self.held = self.held.partition(b"\n")
        return line + mark

    def take(self, size: int) -> bytes:
        parts = []
        while size > 0 and (self.held or self._more()):
            parts.append(self.held[:size])
            self.held = self.held[size:]
            size -= len(parts[-1])
        if size > 0:
            raise ValueError("the archive ends within a record")
        return b"".join(parts)


@dataclass(frozen=True)
class Capture:
    """A record of an ARC file: ``position`` in the file, header ``fields`` by name, and content."""

    position: int
    fields: dict[str, str]
    content: bytes

    def parts(self) -> tuple[bytes, bytes]:
        """HTTP header and payload; content that is no HTTP response is all payload."""
        if self.content[:5] != b"HTTP/":
            return b"", self.content
        header, mark, payload = self.content.partition(b"\r\n\r\n")
        return header + mark, payload


def _capture(source: Source, names: tuple[str, ...]) -> Capture | None:
    """The next record, or None at the end of the file."""
    while True:
        position, line = source.position(), source.line()
        if line.strip():
            break
        if not line and not source._more():
            return None
    # Old crawlers left spaces in URLs, so the other fields are taken from the right.
    values = line.decode("utf-8", "replace").strip().rsplit(" ", len(names) - 1)
    if len(values) != len(names):
        raise ValueError(f"not an ARC header line at {position}: {line[:80]!r}")
    fields = dict(zip(names, values))
    return Capture(position, fields, source.take(int(fields["Archive-length"])))


def _names(source: Source) -> tuple[str, ...]:
    """Read the file's first record, which declares its version and header fields."""
    line = source.line().split()
    if not line[:1] or not line[0].startswith(b"filedesc:"):
        raise ValueError("an ARC file starts with a filedesc record")
    declared = source.take(int(line[-1])).decode("utf-8", "replace").splitlines()
    return tuple(declared[1].split()) if len(declared) > 1 else FIELDS[declared[0].split()[0]]


def captures(path: str) -> Iterator[Capture]:
    """All records of an ARC file after the first."""
    source = Source(path)
    names = _names(source)
    while record := _capture(source, names):
        yield record


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _field(header: bytes, name: str) -> str | None:
    """Value of a field of an HTTP or WARC header, whatever the case of its name."""
    for line in header.split(b"\r\n"):
        key, mark, value = line.partition(b":")
        if mark and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _index(rank_header: str | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows = []
                for found in captures(path):
                    header, payload = found.parts()
                    stamp = found.fields["Archive-date"].ljust(14, "0")
                    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {found.position} {found.fields['URL']}")
                    rank = int(_field(header, rank_header) or -1) if rank_header else int(stamp)
                    rows.append((path, found.position, f"urn:uuid:{name}", found.fields["URL"], date, _digest(payload),
                                 len(payload), rank))
                kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(),
                         pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)],
                    [field.split()[0] for field in INDEX.split(", ")])

    return read


def convert(archives: DataFrame, least_bytes: int = 0, rank_header: str | None = None) -> DataFrame:
    """Convert ARC files to WARC files on shared storage.

    ``archives`` has the files' paths in ``archive``.  Of captures with equal
    payloads of at least ``least_bytes`` bytes, the one with the highest rank
    becomes the response and the others revisit it.  The rank is the whole
    number in the HTTP header field ``rank_header``, or else the capture date.
    Returns the new files' paths in ``archive``.  An ARC file without captures
    adds no record.  A file cut short or with a malformed header line raises
    an error rather than losing records.
    """
    spark = archives.sparkSession
    folder = new_folder(spark, "warc")
    files = stage(archives.select("archive").distinct(), "archives")
    tasks = max(1, files.count())  # one for each file; left to itself, Spark would judge the load by the short paths
    index = stage(files.repartition(tasks).mapInArrow(_index(rank_header), INDEX), "arc_index")
    kept = index.where(F.col("payload_bytes") >= least_bytes).groupBy(
        F.col("digest").alias("kept")).agg(F.max(F.struct("rank", "record_id", "uri", "date")).alias("first"))
    plan = index.join(kept, F.expr(f"digest = kept and payload_bytes >= {int(least_bytes)}"), "left").select(
        "archive", "position", "record_id", "date", "digest",
        F.when(F.col("first.record_id") != F.col("record_id"), F.col("first")).alias("first"))
    plan = plan.select("archive", "position", "record_id", "date", "digest", F.col("first.record_id").alias("refers_to"),
                       F.col("first.uri").alias("refers_uri"), F.col("first.date").alias("refers_date"))
    return stage(plan.repartition(tasks, "archive").sortWithinPartitions("archive", "position").mapInArrow(
        lambda batches: _write(batches, folder), "archive string"), "warc_files")


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    target = source = None
    names: tuple[str, ...] = ()
    opened = ""
    for batch in batches:
        for row in batch.to_pylist():
            if target is None:
                path, system, inner = create(folder, ".warc.gz")
                target = system.open_output_stream(inner, compression=None)
                _record(target, {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
                                 "WARC-Date": row["date"], "Content-Type": "application/warc-fields"},
                        b"format: WARC File Format 1.1\r\n")
            if row["archive"] != opened:
                opened, source = row["archive"], Source(row["archive"])
                names = _names(source)
            found = _capture(source, names)
            if found is None or found.position != row["position"]:
                raise ValueError(f"{opened} changed while it was converted")
            header, payload = found.parts()
            fields = {"WARC-Type": "response" if header else "resource", "WARC-Record-ID": f"<{row['record_id']}>",
                      "WARC-Target-URI": found.fields["URL"], "WARC-Date": row["date"],
                      "WARC-IP-Address": found.fields["IP-address"], "WARC-Payload-Digest": f"sha1:{row['digest']}",
                      "Content-Type": "application/http; msgtype=response" if header else found.fields["Content-type"]}
            if row["refers_to"]:
                fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{row['refers_to']}>",
                           "WARC-Refers-To-Target-URI": row["refers_uri"], "WARC-Refers-To-Date": row["refers_date"],
                           "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                payload = b""
            _record(target, fields, header + payload)
    if target is not None:
        target.close()
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])


def _record(target: BinaryIO, fields: dict[str, str], block: bytes) -> None:
    fields = fields | {"WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    for part in (head.encode(), block, b"\r\n\r\n"):
        target.write(packer.compress(part))
    target.write(packer.flush())


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the captures of WARC files (paths in ``archive``).

    A revisit gets the size of the payload that it refers to.  Raises an error
    if a stored payload does not match its digest.
    """
    records = stage(archives.repartition(max(1, archives.count())).mapInArrow(_read, RECORDS), "warc_records")
    stored = records.where("record_type != 'revisit'").select(F.col("record_id").alias("refers_to"),
                                                              F.col("payload_bytes").alias("stored_bytes"))
    return records.join(stored, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("stored_bytes", "payload_bytes")).drop("stored_bytes")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("archive").to_pylist():
            rows, source = [], Source(path)
            while line := source.line():
                if line != b"WARC/1.1\r\n":
                    continue
                head = b""
                while (line := source.line()) not in (b"\r\n", b""):
                    head += line
                block = source.take(int(_field(head, "Content-Length")))
                source.take(4)
                kind = _field(head, "WARC-Type")
                if kind == "warcinfo":
                    continue
                header, payload = Capture(0, {}, block).parts()
                digest = _field(head, "WARC-Payload-Digest").removeprefix("sha1:")
                if kind != "revisit" and _digest(payload) != digest:
                    raise ValueError(f"{path}: a payload does not match its digest {digest}")
                refers_to = _field(head, "WARC-Refers-To")
                rows.append((_field(head, "WARC-Record-ID").strip("<>"), kind, _field(head, "WARC-Target-URI"),
                             _field(head, "WARC-Date"), header.decode("utf-8", "replace"), len(payload), digest,
                             refers_to and refers_to.strip("<>")))
            names = [field.split()[0] for field in RECORDS.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64() if name == "payload_bytes" else pa.string())
                 for column, name in zip(zip(*rows) if rows else [()] * len(names), names)], names)
