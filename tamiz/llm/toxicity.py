"""Toxicity classifier based on a learned lexicon, fuzzy matching and context windows.

1. Each word is modeled as either abusive or benign. Its posterior is estimated from the labeled
   documents that contain it, with a high prior for seed terms and for fuzzy matches of abusive words.
   Fuzzy matches are found by running Levenshtein automata over the lexicon trie. A match that occurs
   in clean documents, such as "crash" for "trash", ends up with a low posterior.
2. Each hit is weighted by its context window: quotation marks and reported speech indicate a
   mention, while second-person words indicate abuse.
3. Logistic regression converts a document's hits into a probability. It is fitted on leave-one-out
   features, computed with each training document excluded from the word counts.

Training reads a bounded sample of the labeled documents; scoring is a map over whole texts.
No text is shuffled.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm import ragged
from tamiz.llm.documents import sample_by_hash, select_keyed_texts, aggregate_labels
from tamiz.llm.lexicon import MAX_TERM_LENGTH, LexiconTrie
from tamiz.llm.pieces import StringCache
from tamiz.llm.tasks import map_texts, apply_text_udf, cache_per_worker
from tamiz.llm.words import TokenizedTexts
from tamiz.runtime.scratch import materialize, materialize_with_metrics

# Common English insults, treated as abusive unless the labels indicate otherwise.
SEED_TERMS = tuple(
    "asshole bastard bitch dumbass idiot imbecile loser moron scumbag stupid".split()
)
# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your you're yourself dich dein deine tu toi vous eres tú usted".split()
)
REPORTED_SPEECH_WORDS = """said says wrote called calling quoted word words term insult slur sagte schrieb nannte wort
    dit écrit traité mot dijo escribió llamó palabra""".split()
OPENING_QUOTES = "\"'“‘„«"
CLOSING_QUOTES = "\"'”’“»"
# Leetspeak characters and the letters they map to.
LEETSPEAK_SUBSTITUTIONS = ("013457@$!", "oieastasi")
WORD_SEPARATORS = ",.;:?()[]{}<>/|_-"

CONTEXT_WORDS = 4
QUOTE_WORDS = 12
# Baseline log-odds that a hit is abuse rather than a mention, followed by the adjustment for each context type.
_PLAIN = 3.0
_QUOTED = -5.5
_REPORTED = -3.0
_ADDRESSED = 2.5
# P(toxic label | document contains an abusive word), then the priors that any word or a seed term is abusive.
_PRECISION = 0.93
_ANY_WORD_PRIOR = 0.001
_SEED_PRIOR = 0.95
# Minimum abuse probability for a word to count as a hit, and to be added to the trie.
_LEAST_HIT, _LEAST_TERM = 0.05, 0.5
# Prior logistic regression weights: intercept, total hit weight, hit density and maximum hit weight.
_PRIOR_WEIGHTS = (-4.0, 2.0, 1.0, 1.0)
_NEWTON_STEPS = 30
# Bottom-k sketch used to detect near-duplicate examples: number of hashes and words per shingle.
_SKETCH_HASHES, _SKETCH_WORDS = 9, 5


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_likelihood_ratio[Counts: (np.ndarray, Column)](
    toxic: Counts, clean: Counts, base_rate: float
) -> Counts:
    """Return the log-likelihood ratio of the document counts for an abusive versus a benign word."""
    return toxic * float(np.log(_PRECISION / base_rate)) + clean * float(
        np.log((1 - _PRECISION) / (1 - base_rate))
    )


class _NormalizedWords:
    """Tokenized texts, with `codes` mapping each word to its normalized form in `distinct`."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(
            ragged.translate(texts, WORD_SEPARATORS, " " * len(WORD_SEPARATORS))
        )
        trimmed = pc.utf8_trim(
            self.words.vocabulary,
            string.punctuation + OPENING_QUOTES + CLOSING_QUOTES + "¡¿…",
        )
        encoded = ragged.translate(
            pc.utf8_lower(trimmed), *LEETSPEAK_SUBSTITUTIONS
        ).dictionary_encode()
        self.distinct, self.codes = (
            encoded.dictionary,
            encoded.indices.to_numpy()[self.words.codes],
        )

    def abuse_likelihood(
        self, hits: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each hit is abuse rather than a mention.

        `hits` holds word positions, and `text_indices` the text that each one belongs to.
        """
        words = self.words
        first = words.bounds[text_indices]
        last = words.bounds[text_indices + 1] - 1

        def is_near(cues: Sequence[str]) -> np.ndarray:
            cue_positions = np.flatnonzero(
                np.asarray(pc.is_in(self.distinct, pa.array(cues)), bool)[self.codes]
            )
            cues_before = np.searchsorted(
                cue_positions, np.maximum(hits - CONTEXT_WORDS, first)
            )
            return (
                np.searchsorted(
                    cue_positions, np.minimum(hits + CONTEXT_WORDS, last), "right"
                )
                > cues_before
            )

        def find_positions(pattern: str) -> np.ndarray:
            is_match = np.asarray(
                pc.match_substring_regex(words.vocabulary, pattern), bool
            )
            return np.concatenate(
                [[-1], np.flatnonzero(is_match[words.codes]), [len(words.codes)]]
            )

        open_quotes = find_positions(f"^[{OPENING_QUOTES}].")
        close_quotes = find_positions(f"[{CLOSING_QUOTES}]!*$")
        quote_start = open_quotes[np.searchsorted(open_quotes, hits, "right") - 1]
        quote_end = close_quotes[np.searchsorted(close_quotes, quote_start)]
        is_quoted = (
            (quote_start >= first)
            & (hits <= quote_end)
            & (quote_end <= np.minimum(quote_start + QUOTE_WORDS, last))
        )
        return _sigmoid(
            _PLAIN
            + _QUOTED * is_quoted
            + _REPORTED * is_near(REPORTED_SPEECH_WORDS)
            + _ADDRESSED * is_near(SECOND_PERSON_WORDS)
        )


class Lexicon:
    """A trie of abusive `terms`, plus the `toxic` and `clean` document frequencies of each `word` in `counts`."""

    def __init__(
        self,
        terms: Sequence[str],
        seeds: Sequence[str],
        counts: pa.Table,
        base_rate: float,
    ):
        self._trie = LexiconTrie(terms)
        self._base_rate = base_rate
        self._is_seed = np.isin(terms, seeds)
        self._counted = counts["word"].combine_chunks()
        # Words missing from `counts` map to an extra trailing entry with zero documents.
        self._toxic, self._clean = (
            np.append(counts[name].to_numpy(), 0.0) for name in ("toxic", "clean")
        )

        # Estimate the prior for a term's unseen fuzzy matches from its observed fuzzy matches.
        word_idx, term_idx, edits = self._trie.matches(self._counted).T
        word_idx, term_idx = word_idx[edits > 0], term_idx[edits > 0]
        abuse_probs = _sigmoid(
            _log_likelihood_ratio(
                self._toxic[word_idx], self._clean[word_idx], base_rate
            )
        )
        abusive_matches, total_matches = (
            np.bincount(term_idx, weights, len(terms))
            for weights in (abuse_probs, None)
        )
        self._near_miss_prior = (abusive_matches + _SEED_PRIOR) / (total_matches + 1)
        self._priors = StringCache(self._find_priors)

    def _find_priors(self, words: pa.Array) -> pa.Array:
        word_idx, term_idx, edits = self._trie.matches(words).T
        priors = np.full(len(words), _ANY_WORD_PRIOR, np.float32)
        match_priors = np.where(
            edits > 0,
            self._near_miss_prior[term_idx] ** edits,
            self._is_seed[term_idx] * _SEED_PRIOR,
        )
        np.maximum.at(priors, word_idx, np.minimum(match_priors, _SEED_PRIOR))
        return pa.array(priors)

    def evidence(
        self, texts: pa.Array, training_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's feature vector and its distinct words that are likely abusive.

        For leave-one-out features, pass the texts' `training_labels` to subtract them from the word counts.
        """
        normalized = _NormalizedWords(texts)
        count_indices = (
            pc.index_in(normalized.distinct, value_set=self._counted)
            .fill_null(-1)
            .to_numpy()
        )
        priors = self._priors(normalized.distinct).to_numpy().astype(np.float64)
        hits = np.flatnonzero(
            ((count_indices >= 0) | (priors >= _LEAST_HIT))[normalized.codes]
        )
        codes = normalized.codes[hits]
        bounds = np.searchsorted(hits, normalized.words.bounds)
        text_indices = ragged.owners(bounds)

        toxic = self._toxic[count_indices[codes]]
        clean = self._clean[count_indices[codes]]
        if training_labels is not None:
            toxic = np.maximum(toxic - training_labels[text_indices], 0)
            clean = np.maximum(clean - (1 - training_labels[text_indices]), 0)
        abuse_probs = _sigmoid(
            _logit(priors[codes]) + _log_likelihood_ratio(toxic, clean, self._base_rate)
        )
        weights = np.where(
            abuse_probs >= _LEAST_HIT,
            abuse_probs * normalized.abuse_likelihood(hits, text_indices),
            0,
        )

        total_weight = ragged.reduce_segments(np.add, weights, bounds)
        per_hundred_words = 100 * total_weight / np.maximum(normalized.words.counts, 1)
        max_weight = ragged.reduce_segments(np.maximum, weights, bounds)
        features = np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(total_weight),
                np.log1p(per_hundred_words),
                max_weight,
            ]
        )
        abusive_hits = np.flatnonzero(abuse_probs >= _LEAST_TERM)
        term_codes, _, term_bounds = ragged.count_distinct(
            codes[abusive_hits], np.searchsorted(abusive_hits, bounds)
        )
        return features, ragged.to_lists(
            normalized.distinct.take(term_codes), term_bounds
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: abusive `terms`, the per-worker `lexicon` built from them, and logistic regression `weights`."""

    terms: list[str]
    lexicon: Callable[[], Lexicon]
    weights: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the `score` (0 to 1) and the abusive `terms` found. Null or empty text has no hits."""
        lexicon, weights = self.lexicon, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            features, terms = lexicon().evidence(texts)
            return pa.StructArray.from_arrays(
                [_sigmoid(features @ weights), terms], ["score", "terms"]
            )

        return apply_text_udf(score_batch, "score double, terms array<string>", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Fit the model on up to `max_examples` documents that have a 0/1 `label` in `labels`, joined on `doc_id`.

    Model size is bounded only by that sample: the trie holds the lowercase `seeds` and every likely
    abusive word, and counts are stored for all candidate words and fuzzy matches.
    Near-duplicate examples and rows without a label, an ID or any words are ignored. With no training
    examples, the model relies on the seeds alone.
    """

    def with_texts(sample: DataFrame) -> DataFrame:
        return (
            select_keyed_texts(docs)
            .join(F.broadcast(sample), "doc_id")
            .select("doc_id", "text", "label")
        )

    sampled = materialize(
        sample_by_hash(aggregate_labels(labels), "doc_id", max_examples)
    )
    deduplicated = sampled.join(
        _deduplicate_examples(with_texts(sampled)), "doc_id", "semi"
    )
    deduplicated, metrics = materialize_with_metrics(
        deduplicated, toxic=F.sum("label"), all=F.count("*")
    )
    examples = with_texts(deduplicated)
    base_rate = min(((metrics["toxic"] or 0) + 1) / (metrics["all"] + 10), 0.5)
    batch_counts = map_texts(
        examples, _count_document_frequencies, "word string, toxic double, clean double"
    )
    counts = materialize(
        batch_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )

    log_odds = _log_likelihood_ratio(F.col("toxic"), F.col("clean"), base_rate) + float(
        _logit(_ANY_WORD_PRIOR)
    )
    candidates_df = counts.withColumn("log_odds", log_odds).filter(
        F.col("log_odds") >= float(_logit(_LEAST_HIT))
    )
    candidates = candidates_df.toArrow()
    learned_terms = candidates.filter(pc.field("log_odds") >= _logit(_LEAST_TERM))[
        "word"
    ].to_pylist()
    terms = sorted({*seeds, *learned_terms})
    lexicon_counts = pa.concat_tables(
        [
            candidates.drop_columns("log_odds"),
            _filter_fuzzy_matches(counts, terms).toArrow(),
        ]
    )
    lexicon_counts = (
        lexicon_counts.group_by(lexicon_counts.column_names)
        .aggregate([])
        .sort_by("word")
    )
    lexicon = cache_per_worker(
        docs.sparkSession,
        partial(Lexicon, terms, list(seeds), lexicon_counts, base_rate),
    )

    def extract_leave_one_out_features(rows: pa.RecordBatch) -> dict:
        features, _ = lexicon().evidence(rows["text"], rows["label"].to_numpy())
        return {
            "features": ragged.from_matrix(features.round(1)),
            "label": rows["label"],
        }

    # Rounding to one decimal place bounds the number of distinct feature vectors, regardless of row count.
    feature_groups = map_texts(
        examples, extract_leave_one_out_features, "features array<double>, label double"
    ).groupBy("features")
    return ToxicityModel(
        terms,
        lexicon,
        _fit_logistic(feature_groups.agg(F.sum("label"), F.count("*")).collect()),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the `doc_id` of each example that is the first to have more than half of its sketch hashes.

    Counting many near-duplicates of a toxic text would make each of its rarer words look abusive.
    """

    def compute_sketches(rows: pa.RecordBatch) -> dict:
        hashes, bounds = TokenizedTexts(rows["text"]).shingle_sets(_SKETCH_WORDS)
        sizes = np.minimum(np.diff(bounds), _SKETCH_HASHES)
        text_indices = ragged.owners(ragged.lengths_to_bounds(sizes))
        min_hashes = hashes[ragged.concat_ranges(bounds[:-1], sizes)]
        return {
            "doc_id": rows["doc_id"].take(text_indices),
            "hash": min_hashes,
            "share": 1 / sizes[text_indices],
        }

    sketches = map_texts(
        examples, compute_sketches, "doc_id bigint, hash bigint, share double"
    )
    first_occurrences = sketches.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("share", "doc_id").alias("share")
    )
    return (
        first_occurrences.groupBy("doc_id")
        .agg(F.sum("share").alias("new"))
        .filter(F.col("new") > 0.5)
    )


def _count_document_frequencies(rows: pa.RecordBatch) -> dict:
    """Count the toxic and clean documents that contain each word."""
    normalized = _NormalizedWords(rows["text"])
    codes, _, bounds = ragged.count_distinct(normalized.codes, normalized.words.bounds)
    labels = rows["label"].to_numpy()[ragged.owners(bounds)]
    lengths = pc.utf8_length(normalized.distinct).to_numpy()
    is_valid = (lengths > 0) & (lengths <= MAX_TERM_LENGTH)
    toxic, clean = (
        np.bincount(codes, weights, len(lengths))[is_valid].astype(float)
        for weights in (labels, 1 - labels)
    )
    return {
        "word": normalized.distinct.filter(is_valid),
        "toxic": toxic,
        "clean": clean,
    }


def _filter_fuzzy_matches(counts: DataFrame, terms: list[str]) -> DataFrame:
    """Return the rows of `counts` whose word is an exact or fuzzy match for one of `terms`."""
    trie = cache_per_worker(counts.sparkSession, partial(LexiconTrie, terms))

    def filter_batches(batches):
        return (
            batch.take(np.unique(trie().matches(batch["word"])[:, 0]))
            for batch in batches
        )

    return counts.mapInArrow(filter_batches, counts.schema)


def _fit_logistic(
    feature_groups: Sequence[tuple[list[float], float, int]],
) -> np.ndarray:
    """Fit MAP logistic regression weights to (features, toxic count, document count) rows.

    Uses a unit-variance Gaussian prior centered on `_PRIOR_WEIGHTS`.
    """
    prior = np.array(_PRIOR_WEIGHTS)
    if not feature_groups:
        return prior
    features, toxic_counts, doc_counts = map(
        np.array, zip(*feature_groups, strict=True)
    )
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (doc_counts * probs - toxic_counts) + (weights - prior)
        hessian = (features.T * (doc_counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        # Damp the update: far from the optimum, full Newton steps can diverge.
        weights -= step / max(1, np.abs(features @ step).max() / 4)
    return weights
