"""Document quality classifier: Gaussian kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed-size linear model.
Its normal equations are additive, so each partition computes partial sums and the driver solves a small system.
The sums are kept per fold to produce an out-of-fold score for each labelled document, and the calibration
is fitted on those scores. Training uses all labelled documents and does not shuffle any text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.llm import ragged
from tamiz.llm.documents import aggregate_labels
from tamiz.llm.tasks import apply_text_udf
from tamiz.llm.words import TokenizedTexts
from tamiz.runtime.scratch import materialize_with_metrics

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_characters",
    "digit_characters",
    "symbol_characters",
    "short_words",
    "capitalised_words",
    "words_without_letters",
    "words_before_a_stop",
    "words_before_a_comma",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
)
NUM_FOLDS = 4
# Floor on the standard deviation, so low-variance statistics do not inflate small differences into large distances.
_MIN_SPREAD = 0.05
# Bin width and clipping range of the ridge scores used for calibration.
_SCORE_STEP, _SCORE_LIMITS = 0.002, (-1.0, 2.0)


def text_statistics(text: Column | str) -> Column:
    """Return the `STATISTICS` of each text as an array. Non-log values are ratios; all are 0 if there are no words."""
    return apply_text_udf(
        lambda texts: ragged.from_matrix(compute_statistics_matrix(texts)),
        "array<double>",
        text,
    )


def compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in `STATISTICS`."""
    words = TokenizedTexts(texts)
    vocabulary = words.vocabulary
    n_words = np.maximum(words.counts, 1)
    vocab_bytes, vocab_bounds = ragged.from_strings(vocabulary)
    n_characters = words.total(pc.utf8_length(vocabulary))

    def character_ratio(characters: str) -> np.ndarray:
        is_match = np.isin(np.arange(256), list(characters.encode()))[vocab_bytes]
        return words.total(
            ragged.reduce_segments(np.add, is_match, vocab_bounds)
        ) / np.maximum(n_characters, 1)

    def word_ratio(is_match: pa.Array) -> np.ndarray:
        return words.total(is_match) / n_words

    _, frequencies, distinct_bounds = ragged.count_distinct(words.codes, words.bounds)
    is_doubled = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(ragged.owners(words.bounds), prepend=-1) == 0
    )
    n_lines = np.maximum(
        ragged.reduce_segments(np.add, words.ends_line(), words.bounds), 1
    )
    n_trigrams = np.maximum(words.counts - 2, np.minimum(words.counts, 1))
    values = {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(n_characters / n_words),
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "upper_case_characters": character_ratio(string.ascii_uppercase),
        "digit_characters": character_ratio(string.digits),
        "symbol_characters": character_ratio(r"!#$%&*+<=>@\^_`{|}~"),
        "short_words": word_ratio(pc.less_equal(pc.utf8_length(vocabulary), 3)),
        "capitalised_words": word_ratio(
            pc.match_substring_regex(vocabulary, r"^\p{Lu}")
        ),
        "words_without_letters": word_ratio(
            pc.invert(pc.match_substring_regex(vocabulary, r"\p{L}"))
        ),
        "words_before_a_stop": word_ratio(pc.ends_with(vocabulary, ".")),
        "words_before_a_comma": word_ratio(pc.ends_with(vocabulary, ",")),
        "distinct_words": np.diff(distinct_bounds) / n_words,
        "commonest_word": ragged.reduce_segments(
            np.maximum, frequencies - 1, distinct_bounds
        )
        / n_words,
        "doubled_words": ragged.reduce_segments(np.add, is_doubled, words.bounds)
        / n_words,
        "repeated_trigrams": (n_trigrams - np.diff(words.shingle_sets(3)[1])) / n_words,
    }
    return np.column_stack([values[name] for name in STATISTICS])


class FourierFeatures:
    """Random Fourier features whose dot product approximates `exp(-|(a - b) / scale|**2 / 2)` for rows a and b."""

    def __init__(self, scale: np.ndarray, count: int, seed: int):
        self._frequencies = (
            np.random.default_rng(seed).standard_normal((len(scale), count // 2))
            / scale[:, None]
        )
        self.count = 2 * self._frequencies.shape[1]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        angles = rows @ self._frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(2 / self.count)


@dataclass(frozen=True)
class QualityModel:
    """Ridge model `base_rate + features @ weights`, calibrated by interpolating from `knots` to `probabilities`."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 given `text_statistics`, or 0 for a text with no words."""

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            return self._calibrated(ragged.to_matrix(vectors))

        return predict_probability(statistics)

    def score_text(self, text: Column | str) -> Column:
        """Compute `score(text_statistics(text))` using one Python worker per task instead of two."""
        return apply_text_udf(
            lambda texts: self._calibrated(compute_statistics_matrix(texts)),
            "double",
            text,
        )

    def _calibrated(self, rows: np.ndarray) -> pa.Array:
        scores = np.interp(
            self.base_rate + self.features(rows) @ self.weights,
            self.knots,
            self.probabilities,
        )
        return pa.array(
            np.where(rows[:, STATISTICS.index("log_words")] > 0, scores, 0.0)
        )


def fit_quality_model(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on `statistics_df` (`doc_id`, `statistics`) and `labels_df` (`doc_id`, 0/1 `label`).

    `bandwidth` is the kernel bandwidth in standard deviations. Documents with no label, id or words are
    excluded; if no examples remain, every text with words scores 0.5. Rows with a duplicate id each
    count as an example and use the mean label for that id. Other columns are ignored.
    """
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    labelled_df = statistics_df.select("doc_id", "statistics").join(
        aggregate_labels(labels_df), "doc_id"
    )
    # Assign folds by content hash so that duplicates cannot leak across folds.
    train_df, metrics = materialize_with_metrics(
        labelled_df.select(
            "statistics",
            "label",
            F.pmod(F.xxhash64("statistics"), F.lit(NUM_FOLDS)).alias("fold"),
        ),
        base_rate=F.avg(F.when(stat_cols[0] > 0, F.col("label"))),
        spreads=F.array(
            *[
                F.greatest(F.stddev_pop(column), F.lit(_MIN_SPREAD))
                for column in stat_cols
            ]
        ),
    )
    features = FourierFeatures(
        bandwidth * np.array(metrics["spreads"]), n_features, seed
    )
    base_rate = metrics["base_rate"]
    if base_rate is None:
        return QualityModel(
            features, 0.5, np.zeros(features.count), np.zeros(1), np.full(1, 0.5)
        )

    train_df = train_df.filter(stat_cols[0] > 0)
    fold_grams = _build_normal_equations(train_df, features, base_rate)
    total_gram = fold_grams.sum(axis=0)

    def solve_ridge(gram: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            gram[:-1, :-1] + ridge * np.eye(features.count), gram[:-1, -1]
        )

    out_of_fold_weights = np.array(
        [solve_ridge(total_gram - fold_gram) for fold_gram in fold_grams]
    )
    calibration = fit_isotonic(
        *_compute_out_of_fold_scores(train_df, features, base_rate, out_of_fold_weights)
    )
    return QualityModel(features, base_rate, solve_ridge(total_gram), *calibration)


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the centred label appended as the last column."""
    size = features.count + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_by_fold = {}
        for batch in batches:
            centred_labels = batch["label"].to_numpy() - base_rate
            folds = batch["fold"].to_numpy()
            rows = np.column_stack(
                [features(ragged.to_matrix(batch["statistics"])), centred_labels]
            )
            for fold in np.unique(folds).tolist():
                fold_rows = rows[folds == fold]
                gram_by_fold[fold] = gram_by_fold.get(fold, 0) + fold_rows.T @ fold_rows
        for fold, gram in gram_by_fold.items():
            yield pa.record_batch(
                {"fold": [fold], "cells": [gram[np.triu_indices(size)]]}
            )

    partial_sums_df = train_df.mapInArrow(
        sum_partition, "fold bigint, cells array<double>"
    )
    cells = (
        partial_sums_df.select("fold", F.posexplode("cells"))
        .groupBy("fold", "pos")
        .sum("col")
        .toArrow()
    )
    folds, positions, values = (column.to_numpy() for column in cells.columns)
    rows, columns = (axis[positions] for axis in np.triu_indices(size))
    fold_grams = np.zeros((NUM_FOLDS, size, size))
    fold_grams[folds, rows, columns] = fold_grams[folds, columns, rows] = values
    return fold_grams


def _compute_out_of_fold_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    base_rate: float,
    out_of_fold_weights: np.ndarray,
) -> np.ndarray:
    """Return the binned out-of-fold scores in ascending order, with each bin's mean label and example count."""

    @F.arrow_udf("double")
    def compute_score_bin(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        scores = base_rate + (
            features(ragged.to_matrix(vectors)) * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.round(np.clip(scores, *_SCORE_LIMITS) / _SCORE_STEP) * _SCORE_STEP
        )

    bins_df = train_df.groupBy(
        compute_score_bin("statistics", "fold").alias("score")
    ).agg(F.avg("label"), F.count("*"))
    return np.array(sorted(bins_df.collect())).T


def fit_isotonic(
    scores: np.ndarray, means: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending `scores` and a weighted non-decreasing fit to `means` (pool adjacent violators)."""
    pools = []
    for mean, count in zip(means, counts, strict=True):
        width = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_count, prev_width = pools.pop()
            mean = (prev_mean * prev_count + mean * count) / (prev_count + count)
            count = prev_count + count
            width = prev_width + width
        pools.append((mean, count, width))
    pooled_means, _, widths = zip(*pools, strict=True)
    return scores, np.repeat(pooled_means, widths)
