"""Web archives: from one gzip stream per file to one gzip member per record.

Some crawlers compress a whole WARC file as one stream, which can only be read from its
start. The normaliser inflates such a file once and writes every record as a gzip member
of its own, as the WARC standard recommends. Beside the new file it writes an index, one
JSON line per record with its offset and length, so a reader fetches single records.

Records pass through in small pieces: no record and no file has to fit into memory. A task
writes under a name of its own and reports it when complete, so what a lost or repeated
task leaves behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from leadflow.llm.common import groups, spread, stored
from leadflow.session import new_run_dir

PIECE = 1 << 20
INDEX = ("file string, offset bigint, length bigint, record_id string, record_type string, "
         "target_uri string, payload_digest string, refers_to string, payload_length string")
_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
           "payload_length": "x-payload-length"}


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One uncompressed WARC record. Headers without a value are left out."""
    lines = [f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _read_header(source: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as it stands and by lower-cased name; None at the end."""
    first = source.readline()
    while first in (b"\r\n", b"\n"):
        first = source.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {first[:40]!r}")
    raw, fields = first, {}
    while (line := source.readline()).strip():
        raw += line
        name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
        fields[name.strip().lower()] = value.strip()
    return raw + b"\r\n", fields


def _blocks(source: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        piece = source.read(min(PIECE, length))
        if not piece:
            raise ValueError("the archive ends inside a record")
        length -= len(piece)
        yield piece


def split_members(source: BinaryIO, out: BinaryIO) -> Iterator[dict]:
    """Rewrite a gzip-compressed archive record by record; yield each record's index entry."""
    offset = 0
    with gzip.GzipFile(fileobj=source) as inflated:
        while (header := _read_header(inflated)) is not None:
            raw, fields = header
            member, length = zlib.compressobj(6, zlib.DEFLATED, 31), 0
            for piece in chain([raw], _blocks(inflated, int(fields["content-length"])), [b"\r\n\r\n"]):
                length += out.write(member.compress(piece))
            length += out.write(member.flush())
            yield {"offset": offset, "length": length} | {k: fields.get(v) for k, v in _FIELDS.items()}
            offset += length


def _normalise(batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    target, base = pafs.FileSystem.from_uri(folder)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            source, place = pafs.FileSystem.from_uri(path)
            name = f"{uuid.uuid4().hex}.warc.gz"
            with (source.open_input_stream(place, compression=None) as old,
                  target.open_output_stream(f"{base}/{name}", compression=None) as new,
                  target.open_output_stream(f"{base}/{name}.idx", compression=None) as index):
                held = []
                for entry in split_members(old, new):
                    index.write(json.dumps(entry).encode() + b"\n")
                    held.append({"file": name} | entry)
                    if len(held) == 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
            yield pa.RecordBatch.from_pylist(held, schema)


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Rewrite the gzip-compressed archives named by ``paths.path`` into ``folder``.

    Returns the index of all records (columns: ``INDEX``). Archives that already have a
    member per record are rewritten alike. A file that breaks off or holds something other
    than WARC records raises an error; an empty file has no records. A path that is listed
    twice is rewritten twice.
    """
    target, base = pafs.FileSystem.from_uri(folder)
    target.create_dir(base, recursive=True)
    text = {"file", *_FIELDS}
    schema = pa.schema([(c.split()[0], pa.string() if c.split()[0] in text else pa.int64())
                        for c in INDEX.split(", ")])
    return stored(spread(paths.select("path").where("path IS NOT NULL"), "path")
                  .mapInArrow(partial(_normalise, folder=folder, schema=schema), INDEX), "index")


def payload(member: bytes) -> bytes:
    """The payload of a compressed record: its block without the HTTP header of a response."""
    whole = gzip.decompress(member)
    head, _, rest = whole.partition(b"\r\n\r\n")
    block = rest[:-4]
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block


def _measure(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, base = pafs.FileSystem.from_uri(folder)
    for table in groups(batches, ["file"]):
        sizes, digests = [], []
        with files.open_input_file(f"{base}/{table.column('file')[0].as_py()}") as file:
            for offset, length in zip(table.column("offset").to_pylist(), table.column("length").to_pylist()):
                file.seek(offset)
                found = payload(file.read(length))
                sizes.append(len(found))
                digests.append(hashlib.sha256(found).hexdigest())
        table = table.append_column("read_bytes", pa.array(sizes, pa.int64()))
        yield from table.append_column("read_digest", pa.array(digests)).combine_chunks().to_batches()


def measure_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch every record of ``index`` and add its payload's ``read_bytes`` and ``read_digest`` (SHA-256)."""
    return (spread(index, "file").sortWithinPartitions("file", "offset")
            .mapInArrow(partial(_measure, folder=folder), f"{INDEX}, read_bytes bigint, read_digest string"))


def normalised_records(paths: DataFrame) -> DataFrame:
    """Normalise archives into a new folder and read every record back through the index."""
    folder = new_run_dir(paths.sparkSession, "archives")
    return measure_records(normalise_archives(paths, folder), folder)
