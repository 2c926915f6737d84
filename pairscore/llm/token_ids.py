"""Batch text tokenisation that encodes each distinct word only once."""

import json
import os
import string
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pairscore.llm.arrays import binary_column, get_bytes_and_offsets

ID_BYTES = 4

# The word cache is cleared once its estimated size exceeds this limit.
_MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_OVERHEAD = 120
_WORDS_PER_CALL = 4096
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the space before a word, or between a letter and trailing punctuation.
    Texts are split at these boundaries and each piece's ids are cached. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

        config = json.loads(tokenizer_json)
        self._starts_word, self._ends_word = np.zeros((2, 256), bool)
        if _splits_at_words(config):
            added_tokens = [
                token["content"].encode() for token in config["added_tokens"]
            ]
            self._starts_word[:] = True
            self._starts_word[
                _WHITESPACE_LEAD_BYTES + [token[0] for token in added_tokens]
            ] = False
            self._ends_word[
                list(set(string.punctuation.encode()) - set(b"".join(added_tokens)))
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts have no tokens."""
        data, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[:-2] = (data[:-1] == 0x20) & self._starts_word[data[1:]]
        is_boundary[1:-1] |= is_letter[:-1] & self._ends_word[data[1:]]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = binary_column(data, piece_offsets).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = get_bytes_and_offsets(
            pa.array(self._look_up(unique_pieces), pa.large_binary()).take(
                pieces.indices
            )
        )
        return (
            ids.view("<u4"),
            np.diff(id_offsets[np.searchsorted(piece_offsets, text_offsets)])
            // ID_BYTES,
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._ids, self._remembered_bytes = {}, 0
        packed_ids = list(map(self._ids.get, pieces))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [pieces[i].decode() for i in batch_indices], add_special_tokens=False
            )
            for index, encoding in zip(batch_indices, encodings):
                packed_ids[index] = self._ids[pieces[index]] = struct.pack(
                    f"<{len(encoding)}I", *encoding.ids
                )
                self._remembered_bytes += (
                    _CACHE_ENTRY_OVERHEAD + len(pieces[index]) + len(packed_ids[index])
                )
        return packed_ids


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
