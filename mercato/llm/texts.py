"""Words of many texts at once, as Arrow arrays, and compact columns of numbers."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql.types import StructType

#: Bytes of text that a task holds as words at one time (a single longer text is held alone).
PIECE_BYTES = 32 << 20
#: Bytes of text whose words are worked on at one time where only a summary of them is kept.
SLICE_BYTES = 1 << 20

_BLANK, _WORD = re.compile(r"[\t-\r ]"), re.compile(r"[^\t-\r ]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches whose texts (or lists) in ``column`` hold about ``limit`` bytes (or elements)."""
    for batch in batches:
        size = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        lengths = pc.fill_null(size(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b - a == batch.num_rows:
                yield batch
            elif b > a:
                # Copied, as Arrow's ASCII functions misread a string array that starts inside another's buffer.
                parts = [pa.concat_arrays([column]) for column in batch.slice(a, b - a).columns]
                yield pa.RecordBatch.from_arrays(parts, schema=batch.schema)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, A-Z in lower case, and each text's number of words.

    A word is a longest run of characters other than blank, tab, line feed,
    vertical tab, form feed and carriage return. A NULL text has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    flat = lists.flatten()
    keep = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate([[0], np.cumsum(keep.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return flat.filter(keep), np.diff(ends[offsets])


def slices(texts: pa.Array, overlap: int = 0, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, pa.Array, bool]]:
    """All texts in runs of about ``limit`` bytes: their positions, the texts, and whether these have all their words.

    A longer text is cut between words. Each of its slices but the first
    starts with the last ``overlap`` words of what came before, so every run of
    one word more is in some slice.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    long = lengths > limit
    part = np.cumsum(np.where(long, 0, lengths), dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero((np.diff(part) > 0) | long[1:] | long[:-1]) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a and not long[a]:
            # Copied, as Arrow's ASCII functions misread a string array that starts inside another's buffer.
            yield np.arange(a, b), pa.concat_arrays([texts.slice(a, b - a)]), True
        elif b > a:
            text, start, before, all_before = texts[a].as_py(), 0, [], True
            while start < len(text):
                blank = _BLANK.search(text, start + limit)
                end = blank.start() if blank else len(text)
                piece = text[start:end]
                yield np.array([a]), pa.array([" ".join([*before, piece])], pa.large_string()), all_before and end == len(text)
                seen = [*before, *_WORD.findall(piece)]
                all_before = all_before and len(seen) <= overlap
                before = seen[max(0, len(seen) - overlap) :]
                start = end


def coded(flat: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's number in the list of distinct words, and that list."""
    d = flat.dictionary_encode()
    return d.indices.to_numpy(zero_copy_only=False), d.dictionary


def hashes(distinct: pa.Array) -> np.ndarray:
    """A 32-bit number for each string, the same in every process."""
    return np.fromiter(map(zlib.crc32, distinct.cast(pa.large_binary()).to_pylist()), np.uint32, len(distinct))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly over their range, one to one (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def long_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit number for each string, the same in every process, without a loop over the strings.

    The bytes are the digits of a number to an odd base, modulo 2 ** 64.
    Sums over the whole buffer give every string's part of it, and the base's
    inverse shifts that part to the string's own start.
    """
    binary = strings.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if not len(binary):
        return np.zeros(0, np.uint64)
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    sums = np.full(len(data) + 1, _BASE)
    sums[0] = 1
    np.multiply.accumulate(sums, out=sums)
    sums[1:] *= data + np.uint64(1)
    sums[0] = 0
    np.add.accumulate(sums, out=sums)
    part = sums[offsets[1:]] - sums[offsets[:-1]]
    del sums
    back = np.full(len(data) + 1, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed(part * back[offsets[:-1]])


def pack(numbers: np.ndarray, width: int = 4) -> bytes:
    """Non-negative numbers of ``width`` bytes each, every byte place compressed on its own."""
    planes = np.ascontiguousarray(numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, width: int = 4) -> np.ndarray:
    """The numbers of ``pack`` as int64."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").reshape(-1).astype(np.int64)


def pack_strings(strings: pa.Array) -> bytes:
    """Strings as compressed bytes: first their lengths, then their text."""
    lengths = pack(pc.binary_length(strings).to_numpy(zero_copy_only=False))
    text = b"".join(strings.cast(pa.large_binary()).to_pylist())
    return len(lengths).to_bytes(8, "little") + lengths + zstandard.compress(text, 1)


def unpack_strings(data: bytes) -> pa.Array:
    """The strings of ``pack_strings``."""
    size = int.from_bytes(data[:8], "little")
    ends = np.concatenate([[0], np.cumsum(unpack(data[8 : 8 + size]))])
    text = zstandard.decompress(data[8 + size :])
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def extended(schema: StructType, **added: str) -> StructType:
    """A copy of ``schema`` with the named columns after its own."""
    out = StructType(list(schema.fields))
    for name, kind in added.items():
        out.add(name, kind)
    return out


def groups(values: np.ndarray) -> list[np.ndarray]:
    """The positions of each distinct value, one array for each."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(order) else []
