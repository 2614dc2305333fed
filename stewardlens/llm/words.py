"""Vectorized text tokenization that avoids allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stewardlens.llm.batches import to_list_array, lengths_to_offsets

SPACE = ord(" ")
# Fibonacci hashing constant: the odd integer nearest to 2^64 / golden ratio, which mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables that lowercase A-Z and map word delimiters to a space.
_WHITESPACE_TRANSLATION = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (texts := texts.cast(pa.string())).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `to_utf8_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _split_words(texts: pa.Array, translation: bytes) -> pa.ListArray:
    data, offsets = to_utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = data.tobytes().translate(translation)
    word_mask = np.frombuffer(data, np.uint8) != SPACE
    starts, ends = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    words = from_utf8_bytes(
        np.frombuffer(data.translate(None, b" "), np.uint8),
        lengths_to_offsets(ends - starts),
    )
    return to_list_array(np.searchsorted(starts, offsets), words)


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, lowercasing A-Z."""
    return _split_words(texts, _WHITESPACE_TRANSLATION)


def extract_alphanumeric_words(texts: pa.Array) -> pa.ListArray:
    """Extract the lowercased runs of Unicode letters and digits from each text."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]+", " ")
    )
    return _split_words(normalized, _PUNCTUATION_TRANSLATION)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of `data` with the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word's length and first and last eight bytes. Words must be non-empty."""
    data, offsets = to_utf8_bytes(words)
    windows = sliding_uint64_view(data.tobytes() + bytes(8))
    lengths = np.diff(offsets)
    unused_bits = (8 * (8 - lengths).clip(0)).astype(np.uint64)
    prefix = windows[offsets[:-1]] << unused_bits
    suffix = windows[np.maximum(offsets[1:] - 8, offsets[:-1])] << unused_bits
    mixed = ((prefix >> unused_bits) + lengths.astype(np.uint64)) * HASH_MULTIPLIER
    return (mixed ^ mixed >> 32 ^ suffix >> unused_bits) * HASH_MULTIPLIER
