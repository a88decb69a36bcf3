"""Byte-level BPE encoding and decoding using batched merge rounds.

The symbols of many words are stored in one flat array. Each round finds every word's lowest-ranked pair by
binary search over the sorted pair keys, merges all of them at once and removes finished words from the batch.
No shuffle is needed: each task encodes its own rows, and encodes each distinct word only once.
"""

import json
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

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
from tamiz.llm.tasks import apply_text_udf, cache_per_worker

# Pre-tokenization pattern used by byte-level tokenizers; merges never cross word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_WHITESPACE_CODE_POINT = 0x3000
_NO_MERGE = np.iinfo(np.int32).max


class BpeTokenizer:
    """Column expressions for the byte-level BPE tokenizer file at `path`, which only needs to exist locally.

    Results match the tokenizers library without added special tokens, truncation or padding;
    special tokens that appear literally in a text are mapped to their ids. Texts of any length are
    encoded in full, null is treated as empty text, and results are independent of other rows and columns.
    Raises ValueError for unsupported tokenizers.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(tokenizer_json))
        self._codec = cache_per_worker(spark, partial(BpeCodec, tokenizer_json))

    def encode(self, text: Column | str) -> Column:
        """Encode `text` as an array of integer token ids."""
        get_codec = self._codec
        return apply_text_udf(
            lambda texts: get_codec().encode(texts), "array<int>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids. Null arrays, null ids and unknown ids yield empty text; invalid UTF-8 yields U+FFFD."""
        get_codec = self._codec

        @F.arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return decoded(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode `text` in a single Python UDF call, returning a struct of `ids` and `decoded`."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["ids", "decoded"]
            )

        return apply_text_udf(encode_and_decode, "ids array<int>, decoded string", text)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, word marks or dropout."
        )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible characters map to themselves, others to code points from 256 up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class MergeTable:
    """Lookup table of BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        # Append a sentinel larger than any pair key so binary searches stay in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merges[:, 2].astype(np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply merges until no mergeable pair remains and return each word's token ids. Words must be non-empty."""
        # Track each symbol's original position so it can be written back there once its word is fully merged.
        output_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        lengths = np.diff(offsets)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(lengths):
            active_offsets = ragged.lengths_to_bounds(lengths)
            ranks[active_offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, active_offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            output_ids[positions[~is_active]] = symbols[~is_active]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts - 1] = -1
            is_active[pair_starts + 1] = False
            symbols = symbols[is_active]
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, active_offsets)))[
                min_ranks != _NO_MERGE
            ]

            stale_indices = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        token_positions = np.flatnonzero(output_ids >= 0)
        return ragged.to_lists(
            output_ids[token_positions], np.searchsorted(token_positions, offsets)
        )


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


class BpeCodec:
    """Encodes and decodes Arrow arrays with the tokenizer defined by `tokenizer_json`."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet = _build_byte_alphabet()
        vocab = spec["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - self._special.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the tokenizers library's regex engine, since the set of letters varies between Unicode versions.
        self._splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        whitespace_end_bytes = {
            chr(code).encode()[-1]
            for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
            if chr(code).isspace()
        }
        other_end_bytes = bytes(set(range(256)) - whitespace_end_bytes)
        self._cuts = SplitRules(
            [
                (ASCII_LETTERS, ASCII_NON_LETTERS),
                (other_end_bytes, ASCII_WHITESPACE.encode()),
            ],
            self._special,
        )
        self._cache = StringCache(
            lambda pieces: map_by_piece_type(
                pieces, self._encode_words, self._split_and_encode
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_distinct(*self._cuts.apply(texts), self._cache)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        data, token_offsets = ragged.from_strings(
            self._spellings.take(pc.if_else(is_known, ids, None))
        )
        offsets = token_offsets[
            ragged.lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = ragged.from_strings(words)
        return self._merges.apply(self._byte_ids[data], offsets)

    def _split_and_encode(self, pieces: pa.Array) -> pa.ListArray:
        words = pa.array(
            [self._split(piece) for piece in pieces.to_pylist()], pa.list_(pa.string())
        )
        return encode_distinct(
            words.values, words.offsets.to_numpy(), self._encode_words_or_special
        )

    def _split(self, piece: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(piece):
            words += (
                [part]
                if part in self._special
                else [word for word, _ in self._splitter.pre_tokenize_str(part)]
            )
        return words

    def _encode_words_or_special(self, words: pa.Array) -> pa.ListArray:
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        special_matches = special_ids.take(
            pc.index_in(words, value_set=pa.array(list(self._special), pa.string()))
        )
        return pc.coalesce(special_matches, self._encode_words(words))
