"""Passage deduplication using sliding spans of sentences.

A sentence ends at the end of a line or at a word with sentence-ending punctuation. The span starting at
each sentence is hashed, ignoring whitespace and ASCII case. The first occurrence of a span, ordered by
`doc_id` and then position, is kept, and the sentences of all later occurrences are removed. Run-on text
without punctuation, such as a transcript, is split after about one word in eight. These boundaries are
content-defined, so all copies are split identically.

A passage can start and end mid-sentence, so duplicate 50-word windows are removed as well. Anchors
(minimizers) limit how many windows need to be compared. A window's anchor is its half-width n-gram with
the lowest hash, and consecutive windows with the same anchor form a region. Identical windows have
identical anchors. If all regions with a given anchor are identical, they are deduplicated like spans;
otherwise each of their windows is hashed. This does not miss any duplicates.

Only hashes and word indices are compared across the cluster. Counts use map-side aggregation, and a salted
join handles skewed keys, such as a span found in a third of all documents. Texts are shuffled twice.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm import ragged
from tamiz.llm.documents import (
    ROW_KEY,
    annotate_documents,
    select_keyed_texts,
    sanitize_text,
)
from tamiz.llm.tasks import map_texts, apply_text_udf
from tamiz.llm.words import TokenizedTexts
from tamiz.operators.joins import salted_join
from tamiz.runtime.scratch import materialize, materialize_and_release_shuffle

SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""
# Sentences with at least this many words are treated as run-on text and split further.
RUN_ON_WORDS = 50
# For anchor regions, `hash` is the anchor's hash and `content` is the region's hash. Other spans have null `content`.
_SPAN_SCHEMA = "doc_id bigint, variant bigint, hash bigint, content bigint, first int, stop int, again boolean"
_RESULT_SCHEMA = "text string, n_sentences bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class SpanRule:
    """Span size settings: `sentences` sentences, extended to reach `min_words` or ended early at `enough_words`.

    `min_words` prevents text like "Yes. No. Maybe." from counting as a passage. `enough_words` allows a
    passage of long sentences to be detected even if it was pasted into the middle of another sentence.
    Duplicates of at least `passage_words` words are removed in full, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    passage_words: int = 50

    def __post_init__(self):
        if not (self.sentences >= 1 and 1 <= self.min_words <= self.enough_words):
            raise ValueError(
                "A span needs at least one sentence, and 1 <= min_words <= enough_words."
            )
        if self.passage_words < 2:
            raise ValueError("A passage needs at least two words.")


def drop_repeated_spans(docs_df: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans and passages from each row's `text`, keeping the first occurrence.

    Adds `n_sentences` (before deduplication), `n_removed` (sentences fully or partly removed) and
    `removed` (byte ranges removed from the original text).
    Duplicates within a document are also removed. Null text is treated as empty, and text shorter than a
    span is unchanged. Rows with the same `doc_id` are not deduplicated against each other, and rows with a
    null id are only deduplicated internally. Empty input gives empty output, and other columns pass through
    unless their names collide with a result column. Spans are compared by 64-bit hash, so with a trillion
    spans about one in forty million is a false positive due to a hash collision.
    """
    spans_df = materialize(
        map_texts(
            select_keyed_texts(docs_df), partial(_hash_spans, rule=rule), _SPAN_SCHEMA
        )
    )
    candidates_df = _find_repeated_spans(spans_df)
    windows_df = materialize_and_release_shuffle(
        _build_window_spans(
            docs_df,
            _collect_spans_per_row(candidates_df.filter("doubtful")),
            rule.passage_words,
        )
    )
    duplicates_df = _collect_spans_per_row(
        candidates_df.filter(~F.col("doubtful")).unionByName(
            _find_repeated_spans(windows_df)
        )
    )

    def build_result_columns(duplicates: Column) -> dict[str, Column]:
        deduped = apply_text_udf(
            _cut,
            _RESULT_SCHEMA,
            "text",
            duplicates.spans["first"],
            duplicates.spans["stop"],
        )
        return {
            name: deduped[name]
            for name in ("text", "n_sentences", "n_removed", "removed")
        }

    return annotate_documents(docs_df, duplicates_df, build_result_columns)


def _find_repeated_spans(spans_df: DataFrame) -> DataFrame:
    """Return duplicate spans, plus regions flagged `doubtful` because they share an anchor but differ in content."""
    first_seen_df = spans_df.filter(~F.col("again"))
    content_differs = (F.min("content") < F.max("content")).alias("differ")
    counts_df = first_seen_df.groupBy("hash").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("owner"), content_differs
    )
    repeated_df = materialize_and_release_shuffle(counts_df.filter(F.col("count") > 1))
    joined_df = salted_join(
        first_seen_df.drop("content"),
        repeated_df.drop("count"),
        ["hash"],
        key_counts=repeated_df,
    )

    span_cols = [*ROW_KEY, F.struct("first", "stop").alias("span")]
    cross_doc_df = joined_df.filter("differ OR doc_id > owner").select(
        *span_cols, F.expr("differ IS TRUE").alias("doubtful")
    )
    within_doc_df = spans_df.filter("again").select(
        *span_cols, F.lit(False).alias("doubtful")
    )
    return materialize_and_release_shuffle(cross_doc_df.unionByName(within_doc_df))


def _collect_spans_per_row(spans_df: DataFrame) -> DataFrame:
    return materialize_and_release_shuffle(
        spans_df.groupBy(*ROW_KEY).agg(F.collect_set("span").alias("spans"))
    )


def _build_window_spans(
    docs_df: DataFrame, regions_df: DataFrame, width: int
) -> DataFrame:
    """Return a span for each sliding window of `width` words in the given document regions."""

    def build_input_columns(regions: Column) -> dict[str, Column]:
        range_cols = {"firsts": regions.spans["first"], "stops": regions.spans["stop"]}
        return (
            {name: regions[name] for name in ROW_KEY}
            | range_cols
            | {"text": sanitize_text()}
        )

    texts_df = annotate_documents(
        docs_df.select("doc_id", "text"), regions_df, build_input_columns
    ).filter(F.col("variant").isNotNull())
    return map_texts(texts_df, partial(_hash_windows, width=width), _SPAN_SCHEMA)


class _Sentences:
    """Sentence boundaries for a batch of texts.

    Sentence s covers words `word_bounds[s]:word_bounds[s + 1]`; text t covers sentences `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts)
        self.ends_line = self.words.ends_line()
        has_terminator = np.asarray(
            pc.match_substring_regex(self.words.vocabulary, SENTENCE_END_PATTERN), bool
        )
        ends_sentence = has_terminator[self.words.codes] | self.ends_line
        lengths = np.diff(np.flatnonzero(ends_sentence), prepend=-1)
        run_on_indices = np.flatnonzero(np.repeat(lengths >= RUN_ON_WORDS, lengths))
        # Splits are case-insensitive because case does not affect the lowest three bits of an ASCII letter.
        starts = self.words.starts[run_on_indices]
        ends = self.words.ends[run_on_indices]
        ends_sentence[run_on_indices] |= (
            ends - starts + self.words.data[starts] + self.words.data[ends - 1]
        ) % 8 == 0
        self.word_bounds = np.append(0, np.flatnonzero(ends_sentence) + 1)
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)
        self.owners = ragged.owners(self.bounds)


def _hash_spans(rows: pa.RecordBatch, rule: SpanRule) -> dict:
    """Hash the span starting at each sentence and the region around each anchor."""
    sentences = _Sentences(pc.ascii_lower(rows["text"]))
    bounds = sentences.word_bounds
    firsts = np.arange(len(sentences.owners))
    min_stops, max_stops = (
        np.searchsorted(bounds, bounds[:-1] + n)
        for n in (rule.min_words, rule.enough_words)
    )
    stops = np.clip(firsts + rule.sentences, min_stops, max_stops)
    in_bounds = stops <= sentences.bounds[sentences.owners + 1]
    sentence_spans = _build_span_records(
        rows, sentences.words, bounds[firsts[in_bounds]], bounds[stops[in_bounds]]
    )
    anchor_spans = _build_span_records(
        rows,
        sentences.words,
        *_find_anchor_regions(sentences.words, rule.passage_words)
    )
    return {
        name: pa.concat_arrays([values, anchor_spans[name]])
        for name, values in sentence_spans.items()
    }


def _find_anchor_regions(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word range `first:stop` and anchor hash of each run of `width`-word windows sharing an anchor."""
    anchor_width = width // 2
    positions = np.arange(len(words.codes) - anchor_width + 1)
    hashes = words.run_hashes(positions, positions + anchor_width)
    # Pack the position into the low 32 bits, so the minimum also gives its position and the earliest wins ties.
    minima = hashes >> 32 << 32 | positions
    n_compared = 1
    n_candidates = width - anchor_width + 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        minima = np.minimum(minima[:-step], minima[step:])
        n_compared = n_compared + step

    window_starts = ragged.concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
    )
    anchor_starts = minima[window_starts] & 2**32 - 1
    bounds = np.flatnonzero(np.diff(anchor_starts, prepend=-1, append=-1))
    # Invert the anchor hash so that it does not collide with a sentence span containing the same words.
    return (
        window_starts[bounds[:-1]],
        window_starts[bounds[1:] - 1] + width,
        ~hashes[anchor_starts[bounds[:-1]]],
    )


def _hash_windows(rows: pa.RecordBatch, width: int) -> dict:
    words = TokenizedTexts(pc.ascii_lower(rows["text"]))
    firsts = _to_global_word_indices(words, rows["firsts"])
    stops = _to_global_word_indices(words, rows["stops"])
    window_starts = np.sort(
        ragged.concat_ranges(firsts, np.maximum(stops - firsts - width + 1, 0))
    )
    return _build_span_records(rows, words, window_starts, window_starts + width)


def _build_span_records(
    rows: pa.RecordBatch,
    words: TokenizedTexts,
    firsts: np.ndarray,
    stops: np.ndarray,
    anchor_hashes: np.ndarray | None = None,
) -> dict:
    """Build span records from word ranges sorted in ascending order.

    `first:stop` is relative to the span's text, and `again` marks spans that occurred earlier in the same text.
    """
    hashes = words.run_hashes(firsts, stops)
    text_indices = np.searchsorted(words.bounds, firsts, "right") - 1
    order = np.argsort(hashes, kind="stable")
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[1:]] = (np.diff(hashes[order]) == 0) & (
        np.diff(text_indices[order]) == 0
    )
    return {
        "doc_id": rows["doc_id"].take(text_indices),
        "variant": rows["variant"].take(text_indices),
        "hash": pa.array(hashes if anchor_hashes is None else anchor_hashes),
        "content": (
            pa.nulls(len(hashes), pa.int64())
            if anchor_hashes is None
            else pa.array(hashes)
        ),
        "first": pa.array(firsts - words.bounds[text_indices], pa.int32()),
        "stop": pa.array(stops - words.bounds[text_indices], pa.int32()),
        "again": pa.array(is_duplicate),
    }


def _to_global_word_indices(words: TokenizedTexts, index_lists: pa.Array) -> np.ndarray:
    """Convert per-text word indices to indices into the batch's flat word array."""
    local_indices, bounds = ragged.from_lists(index_lists)
    return local_indices + words.bounds[ragged.owners(bounds)]


def _build_coverage_mask(
    words: TokenizedTexts, firsts: pa.Array, stops: pa.Array
) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the spans listed for their text."""
    start_counts, stop_counts = (
        np.bincount(
            _to_global_word_indices(words, index_lists), minlength=len(words.codes) + 1
        )
        for index_lists in (firsts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _get_covered_byte_ranges(
    sentences: _Sentences, covered: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start byte and stop byte of each run of covered words, including whitespace on one side.

    Trailing whitespace is included by default. Leading whitespace is used instead if the run ends its
    text or if removal would delete a line break that the preceding words need.
    """
    words = sentences.words
    word_to_text = ragged.owners(sentences.words.bounds)
    continues_run = np.concatenate(
        [[False], covered[:-1] & covered[1:] & (np.diff(word_to_text) == 0), [False]]
    )
    firsts = np.flatnonzero(covered & ~continues_run[: len(covered)])
    lasts = np.flatnonzero(covered & ~continues_run[1 : len(covered) + 1])
    text_indices = word_to_text[firsts]

    starts_text = firsts == words.bounds[text_indices]
    ends_text = lasts + 1 == words.bounds[text_indices + 1]
    include_trailing = ~ends_text & (
        starts_text | sentences.ends_line[firsts - 1] | ~sentences.ends_line[lasts]
    )
    starts = np.where(
        include_trailing | starts_text, words.starts[firsts], words.ends[firsts - 1]
    )
    stops = np.where(
        include_trailing, words.starts.take(lasts + 1, mode="clip"), words.ends[lasts]
    )
    return text_indices, starts, stops


def _cut(texts: pa.Array, firsts: pa.Array, stops: pa.Array) -> pa.Array:
    sentences = _Sentences(texts)
    covered = _build_coverage_mask(sentences.words, firsts, stops)
    text_indices, starts, ends = _get_covered_byte_ranges(sentences, covered)
    has_removed_words = (
        ragged.reduce_segments(np.add, covered, sentences.word_bounds) > 0
    )

    data = sentences.words.data
    byte_bounds = sentences.words.byte_bounds
    range_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    remaining_bytes = np.delete(data, ragged.concat_ranges(starts, ends - starts))
    removed_ranges = pa.StructArray.from_arrays(
        [starts - byte_bounds[text_indices], ends - byte_bounds[text_indices]],
        ["start", "stop"],
    )
    result = {
        "text": ragged.to_strings(
            remaining_bytes,
            byte_bounds - ragged.lengths_to_bounds(ends - starts)[range_bounds],
        ),
        "n_sentences": np.diff(sentences.bounds),
        "n_removed": np.bincount(
            sentences.owners[has_removed_words], minlength=len(texts)
        ),
        "removed": ragged.to_lists(removed_ranges, range_bounds),
    }
    return pa.record_batch(result).to_struct_array()
