"""Document fingerprints: a Merkle tree over a text's paragraphs and sections.

The leaves are paragraphs; a long one is cut into pieces of about eight words, or of some
characters where a long stretch has no blank, as in Chinese, Japanese or Thai. The cuts
depend on the words around them only, so an edit changes the pieces it touches and no
others. About eight leaves form a section, closed by a blank line or by the digest of its
last leaf. A section's digest covers its leaves, the root covers the sections.

A fingerprint is text: the root, then each section as ``digest:leaves``. Equal texts have
equal roots. Two trees are compared from the top: sections with equal digests are equal,
so only the leaves of the others need a look to find an edit.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from leadflow.llm.common import pieces

#: One in so many words ends a leaf, one in so many leaves ends a section.
WORDS_PER_LEAF = LEAVES_PER_SECTION = 8
#: After so many bytes without a blank, a leaf may end between characters: at one in so many.
LONG_STRETCH, CHARACTERS_PER_LEAF = 48, 16
#: Hex digits kept of the digests below the root.
DIGITS = 8
_MIX = np.random.default_rng(11).integers(1, 2**32, 13)


def _leaves(text: bytes) -> list[bytes]:
    """The text cut after line breaks and after words whose last letters hash to zero.

    In a long stretch without a blank, the same hash cuts between characters.
    """
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return []
    near = np.zeros(len(raw), np.uint32)
    for back in range(1, 13):  # letters that decide, enough to look past punctuation marks
        near[back:] += raw[:-back] * np.uint32(_MIX[back])
    mixed = (near * np.uint32(2_246_822_519)) >> 16
    ends = ((raw == 32) & (mixed % WORDS_PER_LEAF == 0)) | (raw == 10)
    blanks = np.flatnonzero((raw == 32) | (raw == 10))
    gaps = np.diff(blanks, prepend=-1, append=len(raw))
    for k in np.flatnonzero(gaps > LONG_STRETCH):
        stop = blanks[k] if k < len(blanks) else len(raw)
        start = stop - gaps[k] + 1 + LONG_STRETCH
        first = (raw[start:stop] & 0xC0) != 0x80  # a character begins here
        ends[start - 1:stop - 1] |= first & (mixed[start:stop] % CHARACTERS_PER_LEAF == 0)
    cuts = np.flatnonzero(ends) + 1
    places = [0, *cuts.tolist(), len(raw)]
    return [text[a:b] for a, b in zip(places, places[1:]) if b > a]


def fingerprint(text: str | None) -> str:
    """The tree of a text. NULL counts as empty and has a root without sections."""
    sections, leaves = [], []
    parts = _leaves((text or "").encode("utf-8", "surrogatepass"))
    for k, part in enumerate(parts):
        leaves.append(hashlib.blake2b(part, digest_size=16).digest())
        if part == b"\n" or leaves[-1][0] % LEAVES_PER_SECTION == 0 or k == len(parts) - 1:
            sections.append((hashlib.blake2b(b"".join(leaves), digest_size=32).digest(), leaves))
            leaves = []
    root = hashlib.blake2b(b"".join(d for d, _ in sections), digest_size=32).hexdigest()
    return ";".join([root, *(f"{d.hex()[:DIGITS]}:" + "".join(x.hex()[:DIGITS] for x in own)
                             for d, own in sections)])


def _sections(tree: str) -> list[tuple[str, list[str]]]:
    found = []
    for section in tree.split(";")[1:]:
        digest, leaves = section.split(":")
        found.append((digest, [leaves[i:i + DIGITS] for i in range(0, len(leaves), DIGITS)]))
    return found


def likeness(a: str, b: str) -> float:
    """Share of the leaves that two trees have in common, 1 for equal roots."""
    if a.partition(";")[0] == b.partition(";")[0]:
        return 1.0
    left, right = (Counter(x for _, own in _sections(t) for x in own) for t in (a, b))
    return (left & right).total() / max(1, (left | right).total())


def edited_leaves(before: str, after: str) -> list[int]:
    """Places (from 0) of the leaves of ``after`` that ``before`` doesn't have."""
    if before.partition(";")[0] == after.partition(";")[0]:
        return []
    old = _sections(before)
    same, known = {d for d, _ in old}, {x for _, own in old for x in own}
    found, place = [], 0
    for digest, own in _sections(after):
        if digest not in same:
            found += [place + i for i, x in enumerate(own) if x not in known]
        place += len(own)
    return found


def _compare(batches: Iterator[pa.RecordBatch], base: str, others: list[str]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        kept = [c for c in piece.schema.names if c not in (base, *others)]
        own = [fingerprint(t) for t in piece.column(base).to_pylist()]
        columns = [*(piece.column(c) for c in kept), pa.array(own, pa.string())]
        for other in others:
            trees = [fingerprint(t) for t in piece.column(other).to_pylist()]
            columns += [pa.array(trees, pa.string()),
                        pa.array([likeness(a, b) for a, b in zip(own, trees)], pa.float64())]
        names = [f"{c}_{x}" for c in others for x in ("fingerprint", "likeness")]
        yield pa.RecordBatch.from_arrays(columns, [*kept, f"{base}_fingerprint", *names])


def compare_versions(rows: DataFrame, base: str, others: list[str]) -> DataFrame:
    """Fingerprint the text column ``base`` and compare it with the text columns ``others``.

    The text columns give way to ``<base>_fingerprint`` and, for each other column,
    ``<column>_fingerprint`` and ``<column>_likeness`` (0 to 1); the rest of ``rows`` stays.
    Every row stands for itself, so repeated rows and an empty table need no care.
    """
    kept = [f for f in rows.schema.fields if f.name not in (base, *others)]
    added = [T.StructField(f"{base}_fingerprint", T.StringType())]
    for other in others:
        added += [T.StructField(f"{other}_fingerprint", T.StringType()),
                  T.StructField(f"{other}_likeness", T.DoubleType())]
    return rows.mapInArrow(partial(_compare, base=base, others=others), T.StructType([*kept, *added]))
