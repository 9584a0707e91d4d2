"""Encode text as token ids using the `tokenizers` library."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit
from tokenizers import Tokenizer

from hearthline.llm.arrays import (
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    iter_text_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 128


def token_ids(text: Column, tokenizer_file: str, eos_token_id: int) -> Column:
    """Tokenize `text`, append `eos_token_id`, and return the ids as little-endian uint32 bytes.

    No other special tokens are added, and null text is treated as empty. `tokenizer_file` is read
    where the job is submitted; a relative path is resolved against `TOKENIZER_DIR`, if set.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text("utf-8")
    encoder_cls = (
        _WordEncoder
        if _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        else _TextEncoder
    )

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or encoder_cls(tokenizer_json)
            yield pa.concat_arrays(
                [encoder.encode(text_slice) for text_slice in iter_text_slices(texts)]
            )

    return concat(encode(text), lit(np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()))


class _TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = (
            np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes()
            for text in texts.to_pylist()
        )
        return pa.array(encoded, pa.binary())

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class _WordEncoder(_TextEncoder):
    """Produces the same ids as `_TextEncoder` several times faster by caching them per word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Disable the built-in word cache: it outlives the model, leaking worker memory on each task.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = self.word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_flat_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return from_flat_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        cached_words = self.words[:_WORD_CACHE_SIZE]
        cached_ids = self.word_ids[:_WORD_CACHE_SIZE]
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(uncached_words))
        self.words = pa.concat_arrays([cached_words, uncached_words])
        self.word_ids = pa.concat_arrays(
            [cached_ids, self._encode_words(uncached_words)]
        )
        return self.word_ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words, then split the ids by word using each token's byte length."""
        data, offsets = to_flat_bytes(words)
        is_split_point = ~_find_word_ends(data)[offsets]
        is_split_point[::_WORDS_PER_CALL] = True
        strings = (
            from_flat_bytes(data, offsets[is_split_point]).view(pa.string()).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, strings)), TOKEN_ID_DTYPE)
        first_token_indices = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), offsets
        )
        return from_flat_bytes(ids, first_token_indices * TOKEN_ID_DTYPE.itemsize)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or newline follows a visible character.

    Only printable ASCII and two-byte characters from U+00C0 up count as visible, since none of
    them is whitespace. A missed boundary is harmless and only produces a longer word.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_word_end


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never cross word ends."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )
