"""Encode texts as token ids, tokenizing each distinct word in a batch only once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from stewardlens.llm.batches import flat, chunk_texts
from stewardlens.llm.words import SPACE, from_utf8_bytes, to_utf8_bytes

WORD_CHUNK_BYTES = 1 << 16

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_SPLIT_PUNCTUATION = ".,"
# Latin letters with an optional leading space, which a byte-level tokenizer passes to its model unsplit.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary maps non-printable bytes to characters starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token can span, returning the words and each text's offsets into them.

    Splits occur before a space that is known not to follow whitespace, and between an ASCII letter and "." or ",".
    """
    data, offsets = to_utf8_bytes(texts)
    spaces = np.flatnonzero(data[2:] == SPACE) + 2
    may_follow_unicode_space = (data[spaces - 1] > 127) & np.isin(
        data[spaces - 2], _UNICODE_SPACE_BYTES
    )
    punctuation = np.concatenate(
        [np.flatnonzero(data[1:] == ord(char)) + 1 for char in _SPLIT_PUNCTUATION]
    )
    after_letter = (data[punctuation - 1] | 32) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        spaces[(data[spaces - 1] > SPACE) & ~may_follow_unicode_space]
    ] = is_boundary[punctuation[after_letter]] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer, where a text's ids are the concatenation of its words' ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.content.isalpha()
            for token in added_tokens
        )
        and not any(
            set(token.content) & set(_SPLIT_PUNCTUATION + " ") for token in added_tokens
        )
    )


class BatchTokenizer:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        plain_mask = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_pylist()
        ids = [
            (
                [
                    token.id
                    for token in tokenize(
                        word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
                if is_plain
                else self._ids(word)
            )
            for word, is_plain in zip(words.to_numpy(zero_copy_only=False), plain_mask)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        if (
            not _supports_wordwise_encoding(self._tokenizer)
            or not pc.sum(pc.binary_length(texts)).as_py()
        ):
            yield from (np.array(self._ids(text.as_py()), np.uint32) for text in texts)
            return
        words, word_offsets = zip(
            *(_pretokenize(texts[chunk]) for chunk in chunk_texts(texts))
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        dictionary_chunks = (
            words.dictionary[chunk]
            for chunk in chunk_texts(words.dictionary, WORD_CHUNK_BYTES)
        )
        word_ids = pa.concat_arrays(list(map(self._word_ids, dictionary_chunks)))
        start = 0
        for offsets in word_offsets:
            ids = word_ids.take(words.indices[start : start + offsets[-1]])
            yield from np.split(flat(ids), ids.offsets.to_numpy()[offsets[1:-1]])
            start += offsets[-1]
