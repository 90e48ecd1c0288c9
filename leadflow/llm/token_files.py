"""Token ids of a corpus in seekable zstandard files.

A file is a series of independent zstandard frames, one per document, that any
zstandard tool can decompress. Two skippable frames follow: the documents' ids, and the
seek table of the public seekable format with each frame's sizes and checksum. A reader
takes the seek table from the end of the file and decompresses only the documents it
wants. Ids are little-endian unsigned 32-bit integers.

Files hold ranges of ``doc_id`` in ascending order. A task writes its file under a name
of its own and reports it when complete; the manifest lists the reported ones, so what
a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm.common import kept, pieces, read_table, spread, stored
from leadflow.session import new_run_dir

#: Magic numbers of the seekable zstandard format and of a free skippable frame.
SEEK_TABLE, SEEK_FOOTER, DOC_IDS = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
CHECKSUMS = 0x80
#: Words and parts of words whose ids a worker keeps; about 250 bytes each.
CACHED_WORDS = 1_000_000
# Python takes these for white space, tokenizers don't.
_ODD_SPACE = re.compile("[\x1c-\x1f]")


_LATIN = re.compile("[!-~¡-ÿ]+").fullmatch


def _piece_pattern(definition: dict) -> str | None:
    """How a tokenizer cuts normalised words into the pieces that its model sees.

    None unless it normalises by NFC, lower case and white space alone, keeps what one pattern
    matches and turns that into byte characters; only then can pieces be prepared outside it.
    """
    normalizer, cutter = definition.get("normalizer") or {}, definition.get("pre_tokenizer") or {}
    steps = normalizer.get("normalizers", [])
    parts = cutter.get("pretokenizers", [])
    plain = [s["type"] if s["type"] != "Replace" else s["pattern"].get("Regex") for s in steps]
    if sorted(plain) != ["Lowercase", "NFC", r"\s+"] or [p["type"] for p in parts] != ["Split", "ByteLevel"]:
        return None
    split, to_bytes = parts
    if split["behavior"] != "Removed" or not split["invert"] or to_bytes["use_regex"] or to_bytes["add_prefix_space"]:
        return None
    return split["pattern"].get("Regex")


class Encoder:
    """Token ids of texts as bytes. Words are encoded once where the tokenizer allows it.

    A tokenizer that drops white space and never joins across it gives a text the ids of
    its words in turn; this is tried out when the tokenizer is loaded. Words in Latin-1 letters
    are cut further by the tokenizer's own pattern, as many differ in case or punctuation only.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        apart = b"".join(self._encode(["one", "Two,", "3"]))
        self._by_word = self._encode([" one\n Two, \t3 "]) == [apart]
        settings = json.loads(definition)
        pattern = _piece_pattern(settings)
        self._cut = pattern and regex.compile(pattern).findall
        added = [regex.escape(t["content"]) for t in settings.get("added_tokens", [])]
        self._special = regex.compile("|".join(added) or "(?!)").search
        if pattern:
            to_bytes = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._bytes = {c: "".join(p for p, _ in to_bytes(chr(c))) for c in range(0xA1, 0x100)}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece; a word that is the same text has the same."""
        found = self._known.get(piece)
        if found is None:
            tokens = self._tokenizer.model.tokenize(piece if piece.isascii() else piece.translate(self._bytes))
            found = self._known[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return found

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if not self._cut or not _LATIN(word):
                others.append(word)
            elif word.isalpha():
                self._known[word] = self._piece(word.lower())
            elif self._special(word):
                others.append(word)
            else:
                self._known[word] = b"".join(map(self._piece, self._cut(word.lower())))
        self._known.update(zip(others, self._encode(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return self._encode(texts)
        split = [None if _ODD_SPACE.search(t) else t.split() for t in texts]
        new = list({w for ws in split if ws for w in ws if w not in self._known})
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = list({w for ws in split if ws for w in ws})
        self._learn(new)
        known = self._known.__getitem__
        return [self._encode([t])[0] if ws is None else b"".join(map(known, ws))
                for t, ws in zip(texts, split)]


class FrameWriter:
    """Writes one document after the other, then the ids and the seek table."""

    def __init__(self, out: BinaryIO) -> None:
        self._out = out
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._ids: list[int] = []
        self._table: list[bytes] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._out.write(frame)
        self._ids.append(-2**63 if doc_id is None else doc_id)
        self._table.append(struct.pack("<III", len(frame), len(ids),
                                       xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def finish(self) -> None:
        ids = np.array(self._ids, "<i8").tobytes()
        self._out.write(struct.pack("<II", DOC_IDS, len(ids)) + ids)
        table = b"".join(self._table) + struct.pack("<IBI", len(self._table), CHECKSUMS, SEEK_FOOTER)
        self._out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)


def read_frames(file: BinaryIO, wanted: Iterable[int] | None = None
                ) -> Iterator[tuple[int | None, bytes]]:
    """(``doc_id``, ids) of the wanted documents, or of all, in file order.

    Raises ``ValueError`` if the file has no seek table or a frame fails its checksum.
    """
    size = file.seek(0, 2)
    file.seek(max(0, size - 9))
    tail = file.read(9)
    if len(tail) < 9 or struct.unpack("<IBI", tail)[2] != SEEK_FOOTER:
        raise ValueError("no seek table at the end of the file")
    count = struct.unpack("<I", tail[:4])[0]
    start = size - 9 - 12 * count - 8 - 8 * count
    file.seek(start)
    ids = np.frombuffer(file.read(8 * count), "<i8")
    file.seek(start + 8 * count + 8)
    table = np.frombuffer(file.read(12 * count), "<u4").reshape(count, 3)
    places = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
    chosen = range(count) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted)))
    decompressor = zstandard.ZstdDecompressor()
    at = None
    for k in chosen:
        if at != places[k]:
            file.seek(int(places[k]))
        frame = file.read(int(table[k, 0]))
        at = places[k + 1]
        found = decompressor.decompress(frame, max_output_size=int(table[k, 1]))
        if xxhash.xxh64_intdigest(found) & 0xFFFFFFFF != table[k, 2]:
            raise ValueError(f"checksum of document {ids[k]} does not match")
        yield None if ids[k] == -2**63 else int(ids[k]), found


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: Broadcast,
           end_id: int) -> Iterator[pa.RecordBatch]:
    # A new tokenizer has another name, so it never meets the words of the last one.
    operator = f"tokens {xxhash.xxh64_hexdigest(tokenizer.value)}"
    encoder = kept(operator, lambda: Encoder(tokenizer.value))
    end = struct.pack("<I", end_id)
    files, base = pafs.FileSystem.from_uri(folder)
    path, first, tokens, writer, out = f"{base}/{uuid.uuid4().hex}.zst", None, 0, None, None
    for piece in pieces(batches, operator=operator):
        if writer is None:
            out = files.open_output_stream(path, compression=None)
            writer, first = FrameWriter(out), piece.column("doc_id")[0].as_py()
        texts = [t or "" for t in piece.column("text").to_pylist()]
        for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(texts)):
            writer.add(doc_id, ids + end)
            tokens += len(ids) // 4 + 1
    if writer is not None:
        writer.finish()
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"file": os.path.basename(path), "first_id": first, "tokens": tokens}],
            pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("tokens", pa.int64())]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write every text's ids under ``folder``; return the manifest of the files.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Each
    document ends with ``end_id``; a NULL or empty text is that id alone. Rows without a
    ``doc_id`` come first; rows that share one stand together, in order of their texts.
    The manifest has ``file``, ``first_id``, ``tokens`` and ``start``, the number of ids in
    all files before it. An empty table gives an empty manifest.
    """
    files, base = pafs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    with open(tokenizer_file, encoding="utf-8") as definition:
        tokenizer = docs.sparkSession.sparkContext.broadcast(definition.read())
    written = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id),
                           "file string, first_id bigint, tokens bigint"))
    manifest = stored(written, "manifest")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, base = pafs.FileSystem.from_uri(folder)
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            rows = []
            with files.open_input_file(f"{base}/{name}") as file:
                for doc_id, ids in read_frames(file):
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    return (spread(manifest.select("file", "start"), "file")
            .mapInArrow(partial(_read, folder=folder),
                        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` to a new folder of token files and read them back."""
    folder = new_run_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer_file, end_id), folder)


def word_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table, with id 2 at each document's end."""
    return tokenized(read_table(spark, data_dir, "documents"), word_tokenizer(), end_id=2)
