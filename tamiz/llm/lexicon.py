"""Fuzzy matching of words against a lexicon, using Levenshtein automata over a trie.

Each word has a bit-parallel automaton (Wu and Manber, 1992): bit i of mask d is set while the current
trie prefix is within d edits of the word's first i characters. Thousands of automata traverse the trie
together, breadth first, and a branch is pruned as soon as no term below it can match.

Allowing all edits near the root would prevent pruning. However, either a term's first half has at most
half of the allowed edits, or its second half has none. The terms are therefore also indexed in reverse,
and each trie allows the full edit budget only past a term's midpoint (Mihov and Schulz, 2004).
This introduces no false negatives.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamiz.llm import ragged

MAX_EDITS = 2
# Any word that can match a term must fit in a 64-bit mask.
MAX_TERM_LENGTH = 60
_WORD_BATCH_SIZE = 4096
_ONE = np.uint64(1)


def get_max_edit_distance(term: str) -> int:
    """Return the edit budget: from 0 for short terms, whose misspellings are other words, to 2 for long terms."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else MAX_EDITS


class LexiconTrie:
    """Fuzzy-match index over distinct `terms`, each 1 to `MAX_TERM_LENGTH` characters long."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"A term has 1 to {MAX_TERM_LENGTH} characters.")
        entries = list(enumerate(terms))
        self._forwards = [
            _Trie(
                {
                    term_id: term
                    for term_id, term in entries
                    if get_max_edit_distance(term) // 2 == edits
                },
                edits,
            )
            for edits in range(MAX_EDITS // 2 + 1)
        ]
        self._backwards = _Trie(
            {
                term_id: term[::-1]
                for term_id, term in entries
                if get_max_edit_distance(term)
            },
            0,
        )

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a (word index, term id, edit distance) row for each match within `get_max_edit_distance`."""
        match_batches = [
            rows for trie in self._forwards for rows in trie.matches(words)
        ]
        match_batches += self._backwards.matches(pc.utf8_reverse(words))
        return np.unique(
            np.concatenate([np.empty((0, 3), np.intp), *match_batches]), axis=0
        )


class _Trie:
    """Array-backed trie of `terms`, keyed by id, that allows `max_prefix_edits` in each term's first half.

    Nodes are numbered breadth first in lexicographic order, so siblings are contiguous.
    """

    def __init__(self, terms: Mapping[int, str], max_prefix_edits: int):
        prefixes = {
            term[:length]
            for term in terms.values()
            for length in range(1, len(term) + 1)
        }
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([-1, *(node_ids[prefix[:-1]] for prefix in prefixes[1:])])
        last_letters = [-1, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        # Letter 0 is reserved for characters that appear in no term.
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)
        self._edges = parents * len(self._alphabet) + self._letter

        # Per node, over all terms through it: the maximum edit budget so far and a bit mask of valid word lengths.
        self._budget = np.full(len(prefixes), max_prefix_edits)
        self._lengths = np.zeros(len(prefixes), np.uint64)
        self._term, self._term_budget = np.full((2, len(prefixes)), -1)
        for term_id, term in terms.items():
            path = [node_ids[term[:length]] for length in range(len(term) + 1)]
            edits = get_max_edit_distance(term)
            second_half = path[len(term) // 2 + 1 :]
            self._term[path[-1]], self._term_budget[path[-1]] = term_id, edits
            self._budget[second_half] = np.maximum(self._budget[second_half], edits)
            self._lengths[path] |= np.uint64(
                2 ** (len(term) + edits + 1) - 2 ** (len(term) - edits)
            )
        self._may_branch = np.isin(np.arange(len(prefixes)), parents[self._budget > 0])

    def matches(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of (word index, term id, edit distance) rows.

        Includes every match within the prefix edit budget, and possibly other matches.
        """
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), 63)
        candidates = np.flatnonzero(
            self._lengths[0] >> lengths.astype(np.uint64) & _ONE
        )
        for start in range(0, len(candidates), _WORD_BATCH_SIZE):
            batch = candidates[start : start + _WORD_BATCH_SIZE]
            for rows, term_ids, edits in self._walk(
                self._letters(words.take(batch), lengths[batch]), lengths[batch]
            ):
                yield np.column_stack([batch[rows], term_ids, edits])

    def _letters(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Encode each word as a column of alphabet indices, zero-padded to the maximum traversal depth."""
        codes = np.frombuffer(
            ragged.from_strings(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        indices = np.minimum(
            np.searchsorted(self._alphabet, codes), len(self._alphabet) - 1
        )
        letters = np.zeros((len(words), lengths.max() + MAX_EDITS + 1), np.intp)
        letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.where(
            self._alphabet[indices] == codes, indices, 0
        )
        return letters.T

    def _children(
        self, nodes: np.ndarray, next_letter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and count of the children to visit: all, or only the exact match if no edit is allowed."""
        first_edge = nodes * len(self._alphabet)
        may_branch = self._may_branch[nodes]
        start = np.searchsorted(
            self._edges, first_edge + np.where(may_branch, 0, next_letter)
        )
        stop = np.searchsorted(
            self._edges,
            first_edge + np.where(may_branch, len(self._alphabet), next_letter + 1),
        )
        return start, stop - start

    def _walk(
        self, letters: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        word_idx = np.arange(len(lengths))
        accept_masks = _ONE << lengths.astype(np.uint64)
        # For each word and letter, bit i is set if the word's i-th character is that letter.
        masks = np.zeros((len(word_idx), len(self._alphabet)), np.uint64)
        for position, letter_ids in enumerate(letters[: lengths.max()], 1):
            masks[word_idx, letter_ids] |= np.uint64(1 << position)
        # In the initial state, d edits can delete up to d leading characters.
        states = np.array(
            [[2 ** (d + 1) - 1] for d in range(MAX_EDITS + 1)], np.uint64
        ).repeat(len(word_idx), 1)
        nodes = np.zeros_like(word_idx)

        for next_letters in letters:
            first_child, fanout = self._children(nodes, next_letters[word_idx])
            parent_idx = np.repeat(np.arange(len(word_idx)), fanout)
            nodes = ragged.concat_ranges(first_child, fanout)
            length_matches = np.flatnonzero(
                self._lengths[nodes] & accept_masks[word_idx][parent_idx]
            )
            parent_idx = parent_idx[length_matches]
            nodes = nodes[length_matches]
            word_idx = word_idx[parent_idx]
            states = _advance_states(
                states.take(parent_idx, axis=1), masks[word_idx, self._letter[nodes]]
            )

            valid_bits = (accept_masks[word_idx] << _ONE) - _ONE
            active = np.flatnonzero(
                states[self._budget[nodes], np.arange(len(nodes))] & valid_bits
            )
            word_idx = word_idx[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)

            terminals = np.flatnonzero(self._term[nodes] >= 0)
            edits = (states[:, terminals] & accept_masks[word_idx[terminals]] == 0).sum(
                axis=0
            )
            is_match = edits <= self._term_budget[nodes[terminals]]
            yield word_idx[terminals[is_match]], self._term[
                nodes[terminals[is_match]]
            ], edits[is_match]


def _advance_states(states: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Advance the automata by one letter, applying match, insertion, substitution and deletion transitions."""
    next_states = states << _ONE & masks
    for edits in range(1, MAX_EDITS + 1):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << _ONE
        )
    return next_states
