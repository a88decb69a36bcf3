"""Text encoding with any Hugging Face `tokenizers` tokenizer file."""

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tamiz.llm import ragged
from tamiz.llm.documents import ASCII_WHITESPACE
from tamiz.llm.pieces import (
    ASCII_LETTERS,
    ASCII_NON_LETTERS,
    SplitRules,
    StringCache,
    map_by_piece_type,
    encode_distinct,
)

# Serialized normalizer and pre-tokenizer steps of tokenizers that drop whitespace and encode words independently.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORDS_PER_CALL = 500
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class LibraryEncoder:
    """Encode texts to token ids with `tokenizers`, without added special tokens, truncation or padding.

    The library's throughput is about 1 MB/s, so each distinct word is encoded only once when the
    tokenizer's pipeline guarantees that a word's ids are independent of its context.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = None
        if _supports_word_level_encoding(spec):
            always_split_before = (ASCII_WHITESPACE + string.digits).encode()
            rules = [
                (ASCII_LETTERS, ASCII_NON_LETTERS),
                (bytes(range(256)), always_split_before),
            ]
            self._cuts = SplitRules(
                rules, [token["content"] for token in spec["added_tokens"]]
            )
            vocabulary = self._tokenizer.get_vocab()
            suffix = spec["model"]["end_of_word_suffix"]
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._cache = StringCache(
                lambda pieces: map_by_piece_type(
                    pieces, self._encode_words, self._encode_each
                )
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            encode_distinct(*self._cuts.apply(texts), self._cache)
            if self._cuts
            else self._encode_each(texts)
        )

    def _ids(self, text: str) -> list[int]:
        """Encode a single text. Passing one text per call limits the library to the task's own core."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, then split the ids at end-of-word tokens."""
        results = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = np.array(
                self._ids(ragged.from_strings(batch)[0].tobytes().decode()), np.int32
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            # Normalization can decompose a letter into a letter and a combining mark, splitting one word into several.
            is_aligned = len(word_ends) == len(batch)
            results.append(
                ragged.to_lists(ids, np.append(0, word_ends))
                if is_aligned
                else self._encode_each(batch)
            )
        return pa.concat_arrays(results)


def _supports_word_level_encoding(spec: dict) -> bool:
    normalizers = (spec["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        normalizers + pre_tokenizers == _WORD_LEVEL_STEPS
        and bool(spec["model"].get("end_of_word_suffix"))
        and not spec["model"].get("dropout")
        and not any(
            token["single_word"] or token["normalized"]
            for token in spec["added_tokens"]
        )
    )
