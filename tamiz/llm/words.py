"""Vectorized tokenization of text batches. Expensive operations run once per distinct word."""

import numpy as np
import pyarrow as pa
import xxhash

from tamiz.llm import ragged

# The 64-bit golden ratio constant. It is odd, so its powers are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into dictionary-encoded words.

    Word i is `vocabulary[codes[i]]` and is stored at `data[starts[i]:ends[i]]`. Text t spans the words
    `bounds[t]:bounds[t + 1]` and the bytes `byte_bounds[t]:byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = ragged.from_strings(texts)
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        encoded = ragged.to_strings(
            self.data[in_word], ragged.lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.intp)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, which has one value per vocabulary entry, over the words of each text."""
        return ragged.reduce_segments(
            np.add, np.asarray(vocab_values, np.float64)[self.codes], self.bounds
        )

    def ends_line(self) -> np.ndarray:
        """Return a boolean mask marking the last word of each line."""
        line_ends = np.concatenate(
            [np.flatnonzero(self.data == ord("\n")), self.byte_bounds[1:]]
        )
        words_before = np.searchsorted(self.starts, line_ends)
        is_last = np.zeros(len(self.codes), bool)
        is_last[words_before[words_before > 0] - 1] = True
        return is_last

    def run_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each word span `start:stop`."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        factors = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        powers, inverses = (
            np.cumprod(np.full(len(self.codes), factor, np.uint64))
            for factor in factors
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes[self.codes] * powers)]
        )
        return ((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]).view(
            np.int64
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each text's `width`-word shingles, and their per-text bounds.

        A text shorter than `width` yields one shingle of all its words; a text with no words yields none.
        """
        widths = np.minimum(self.counts, width)
        shingle_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = ragged.concat_ranges(self.bounds[:-1], shingle_counts)
        hashes = self.run_hashes(starts, starts + np.repeat(widths, shingle_counts))
        distinct_hashes, _, bounds = ragged.count_distinct(
            hashes, ragged.lengths_to_bounds(shingle_counts)
        )
        return distinct_hashes, bounds
