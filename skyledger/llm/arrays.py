"""Vectorized helpers that process text batches as flat NumPy arrays, for operators that run in Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target chunk size for text processing, small enough for a chunk's arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 19


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of whole texts in an Arrow UDF. `return_type` is a DDL type string.

    Nulls are treated as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(chunk).cast(arrow_type) for chunk in chunks(texts.fill_null(""))
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, spark_type)(F.make_valid_utf8(text))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes`. Texts are never split, so a long text makes a larger slice."""
    for start, end in chunk_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    ):
        yield texts[start:end]


def chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) index ranges whose `sizes` sum to about `target_size`."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their start offsets, including a final end offset."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `to_utf8_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_utf8_buffer`, but with values and offsets in Unicode code points."""
    joined = to_utf8_buffer(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words cannot span text boundaries."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by a final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run: the first index and every index where any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build a list array from `values`, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per word from concatenated bytes or code points. Words must be non-empty."""
    starts = lengths_to_offsets(lengths)[:-1]
    positions = np.arange(len(symbols)) - np.repeat(starts, lengths)
    return np.add.reduceat(mix64(positions << 21 | symbols), starts)


def build_char_class_table(char_classes: Mapping[str, int]) -> np.ndarray:
    """Build a lookup table from each code point to the value of its last matching character class, or 0 if none."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for pattern, value in char_classes.items():
        for match in regex.finditer(f"(?V1){pattern}+", all_chars):
            table[match.start() : match.end()] = value
    return table
