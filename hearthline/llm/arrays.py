"""Conversions between Arrow batches and flat NumPy arrays within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def iter_slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield bounds for slices of about `max_bytes` to limit memory use. Texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return pairwise(
        [*np.flatnonzero(changes(starts // max_bytes)).tolist(), len(texts)]
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield the slices given by `iter_slice_bounds`, replacing nulls with empty strings.

    Unused memory is released to the OS after the last slice. Arrow would otherwise retain it in
    the Python worker, which lives as long as its executor.
    """
    for start, end in iter_slice_bounds(texts, max_bytes):
        yield texts[start:end].fill_null("")
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * num_columns, matrix.ravel()
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(token_lists.flatten()).to_numpy() > 0
    encoded = token_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy()[is_word],
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace every non-letter ASCII character with a space."""
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    return from_flat_bytes(np.where(is_letter, data, np.uint8(ord(" "))), offsets).view(
        pa.string()
    )


def byte_ngrams(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return a zero-copy view of the overlapping byte n-grams, each read as a `dtype` integer."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets (prefix sums), followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values that begin at `starts[i]` and advance by `step`."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )
