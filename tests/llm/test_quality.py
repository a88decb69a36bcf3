"""Tests for the quality classifier: components against direct calculations, and held-out accuracy. Texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tamiz.llm import queries
from tamiz.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_isotonic,
    fit_quality_model,
    compute_statistics_matrix,
    text_statistics,
)
from tamiz.runtime.scratch import materialize
from tamiz.sources.tables import read_table
from tests.building import as_dict, make_df
from tests.llm.corpus import (
    documents,
    get_held_out_ids,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    copy_with_flipped_held_out_labels,
)


def create_text_statistics_df(spark, rows):
    return materialize(
        documents(spark, rows).withColumn("statistics", text_statistics("text"))
    )


def create_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def test_computes_statistics_for_short_and_blank_texts():
    statistics, blank_statistics = compute_statistics_matrix(
        pa.array(["Go on, go go go.\n42 ##", " "])
    )
    assert dict(zip(STATISTICS, statistics, strict=True)) == pytest.approx(
        {
            "log_words": np.log(8),
            "log_word_length": np.log1p(16 / 7),
            "log_words_per_line": np.log1p(3.5),
            "upper_case_characters": 1 / 16,
            "digit_characters": 2 / 16,
            "symbol_characters": 2 / 16,
            "short_words": 1,
            "capitalised_words": 1 / 7,
            "words_without_letters": 2 / 7,
            "words_before_a_stop": 1 / 7,
            "words_before_a_comma": 1 / 7,
            "distinct_words": 6 / 7,
            "commonest_word": 1 / 7,
            "doubled_words": 1 / 7,
            "repeated_trigrams": 0,
        }
    )
    assert not blank_statistics.any()


def test_fourier_features_approximate_gaussian_kernel():
    samples = np.random.default_rng(0).standard_normal((30, 3))
    scale = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures(scale, 20_000, seed=1)(samples)
    kernel = np.exp(-(((samples[:, None] - samples) / scale) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_matches_minimax_formula():
    rng = np.random.default_rng(2)
    means = rng.random(25) + np.linspace(0, 1, 25)
    counts = rng.integers(1, 9, 25)

    def weighted_mean(first, last):
        return np.average(means[first : last + 1], weights=counts[first : last + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(i, 25)) for a in range(i + 1))
        for i in range(25)
    ]
    assert fit_isotonic(np.arange(25), means, counts)[1] == pytest.approx(expected)


def test_distributed_fit_matches_closed_form_ridge_and_is_calibrated_on_noisy_labels(
    spark,
):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(5, 20)) for _ in range(600)]
    texts = [
        text.replace(" ", " | ") if doc_id % 2 else text
        for doc_id, text in enumerate(texts)
    ]
    labels = np.array(
        [rng.random() < (0.2 if doc_id % 2 else 0.9) for doc_id in range(600)], int
    )
    statistics_df = create_text_statistics_df(spark, list(enumerate(texts)))
    model = fit_quality_model(
        statistics_df,
        create_labels_df(spark, list(enumerate(labels.tolist()))),
        ridge=1.0,
    )

    features = model.features(compute_statistics_matrix(pa.array(texts)))
    expected_weights = np.linalg.solve(
        features.T @ features + np.eye(256), features.T @ (labels - labels.mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    scores = np.array(
        statistics_df.orderBy("doc_id").select(model.score("statistics")).collect()
    ).ravel()
    assert np.abs(scores - np.tile([0.9, 0.2], 300)).mean() < 0.06


def test_handles_edge_case_rows_and_labels_and_scores_blank_texts_zero(spark):
    statistics_df = create_text_statistics_df(spark, edge_case_rows())
    for labels, expected_score in (
        ([], 0.5),
        ([(4, 1), (1, 0), (None, 0), (5, None), (99, 0)], 1.0),
        ([(4, 0), (4, 1)], 0.5),
    ):
        scored_rows = statistics_df.select(
            "text",
            fit_quality_model(statistics_df, create_labels_df(spark, labels)).score(
                "statistics"
            ),
        ).collect()
        assert len(scored_rows) == len(edge_case_rows())
        assert all(
            score == (expected_score if (text or "").strip() else 0)
            for text, score in scored_rows
        )
    empty_df = create_text_statistics_df(spark, [])
    assert (
        empty_df.select(
            fit_quality_model(empty_df, create_labels_df(spark, [(1, 1)])).score(
                "statistics"
            )
        ).collect()
        == []
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, medium, output):
    result = materialize(queries.quality_scores(spark, medium))
    held_out_predictions = as_dict(result.filter("held_out"), "doc_id", "predicted")
    assert set(held_out_predictions) == get_held_out_ids(medium, 0, 5)
    labels = read_sample_rows(medium, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                held_out_predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in held_out_predictions
            ]
        )
        > 0.97
    )
    is_valid_prediction = F.col("score").between(0, 1) & (
        F.col("predicted") == (F.col("score") >= 0.3).cast("int")
    )
    assert (
        result.filter(is_valid_prediction).count()
        == read_table(spark, medium, "documents").count()
    )

    flipped_result = queries.quality_scores(
        spark,
        copy_with_flipped_held_out_labels(medium, output, set(held_out_predictions)),
    )
    assert as_dict(flipped_result, "doc_id", "score") == pytest.approx(
        as_dict(result, "doc_id", "score"), abs=1e-6
    )
