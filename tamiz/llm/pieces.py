"""Text splitting and caching utilities, so that repeated pieces of text are encoded only once."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamiz.llm import ragged

CACHE_BYTES = 48 * 1024**2
ASCII_LETTERS = string.ascii_letters.encode()
ASCII_NON_LETTERS = bytes(byte for byte in range(128) if byte not in ASCII_LETTERS)


class StringCache:
    """Memoize a vectorized function of distinct strings, caching up to `CACHE_BYTES`.

    Entries are never evicted, because the strings seen first tend to be the most frequent.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._results = compute(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        key_positions = pc.index_in(self._keys, value_set=keys)
        hit_positions = key_positions.drop_null().to_numpy()
        is_miss = np.ones(len(keys), bool)
        is_miss[hit_positions] = False
        new_keys = keys.filter(is_miss)
        cached_results = self._results.filter(key_positions.is_valid())
        new_results = self._compute(new_keys)
        if (
            self._keys.nbytes
            + self._results.nbytes
            + new_keys.nbytes
            + new_results.nbytes
            <= CACHE_BYTES
        ):
            self._keys = pa.concat_arrays([self._keys, new_keys])
            self._results = pa.concat_arrays([self._results, new_results])
        output_positions = np.concatenate([hit_positions, np.flatnonzero(is_miss)])
        return pa.concat_arrays([cached_results, new_results]).take(
            np.argsort(output_positions)
        )


class SplitRules:
    """Pairs of adjacent bytes between which a text can be split without changing its encoding.

    Each (left, right) rule allows a split between any left byte and any right byte. Strings in
    `protected_tokens` are never split.
    """

    def __init__(
        self, rules: Iterable[tuple[bytes, bytes]], protected_tokens: Iterable[str]
    ):
        self._allowed = np.zeros((256, 256), bool)
        for left_bytes, right_bytes in rules:
            self._allowed[np.ix_(list(left_bytes), list(right_bytes))] = True
        for token_bytes in map(str.encode, protected_tokens):
            self._allowed[list(token_bytes[:-1]), list(token_bytes[1:])] = False

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts`, returning a flat array of pieces and each text's bounds within it."""
        data, bounds = ragged.from_strings(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._allowed.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)
        return ragged.to_strings(data, split_offsets), np.searchsorted(
            split_offsets, bounds
        )


def encode_distinct(
    pieces: pa.Array, bounds: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Apply `encode` to the distinct `pieces` and return the token ids of each group delimited by `bounds`."""
    dict_array = pieces.dictionary_encode()
    ids, piece_bounds = ragged.from_lists(
        encode(dict_array.dictionary).take(dict_array.indices)
    )
    return ragged.to_lists(ids, piece_bounds[bounds])


def map_by_piece_type(
    pieces: pa.Array,
    word_fn: Callable[[pa.Array], pa.Array],
    fallback_fn: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Apply `word_fn` to words (a space followed by letters) and `fallback_fn` to other pieces, preserving order."""
    is_word = np.asarray(pc.match_substring_regex(pieces, r"^ \p{L}+$"), bool)
    results = pa.concat_arrays(
        [word_fn(pieces.filter(is_word)), fallback_fn(pieces.filter(~is_word))]
    )
    return results.take(
        np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word)) - 1
    )
