"""Tests for the toxicity classifier. The insults and surrounding sentences are synthetic test data."""

import random
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamiz.llm import queries
from tamiz.llm.lexicon import MAX_TERM_LENGTH, LexiconTrie, get_max_edit_distance
from tamiz.llm.toxicity import SEED_TERMS, fit_toxicity_model
from tamiz.runtime.scratch import materialize
from tests.building import as_dict, make_df
from tests.llm.corpus import (
    documents,
    get_held_out_ids,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    copy_with_flipped_held_out_labels,
)

INVENTED_INSULTS = ("grumblewort", "snarfle", "plonkhead")


def edit_distance(word, term):
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_misspelling(word, term):
    return edit_distance(word, term) <= get_max_edit_distance(term)


def assert_trie_matches_edit_distance(terms, words):
    pairs = product(enumerate(words), enumerate(terms))
    expected = [
        [i, j, edit_distance(word, term)]
        for (i, word), (j, term) in pairs
        if is_misspelling(word, term)
    ]
    assert LexiconTrie(terms).matches(pa.array(words, pa.string())).tolist() == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.sets(st.text("aé", min_size=1, max_size=12), max_size=12),
    st.lists(st.text("aé😀", max_size=14), max_size=12),
)
def test_trie_matches_reference_edit_distance(terms, words):
    assert_trie_matches_edit_distance(sorted(terms), words)


def test_trie_matches_two_edits_at_any_position():
    def generate_single_edits(words):
        edits = [("", 1), ("x", 0), ("x", 1)]
        return {
            word[:i] + inserted + word[i + num_deleted :]
            for word in words
            for i in range(13)
            for inserted, num_deleted in edits
        }

    assert_trie_matches_edit_distance(
        INVENTED_INSULTS,
        sorted(generate_single_edits(generate_single_edits(INVENTED_INSULTS))),
    )


def test_trie_handles_max_length_term_and_longer_words():
    assert_trie_matches_edit_distance(
        ["x" * MAX_TERM_LENGTH],
        ["x" * length for length in (0, 57, 58, 60, 62, 63, 64, 5000)],
    )


def create_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, label int", rows)


def assess_texts(spark, model, texts):
    assessed_df = documents(spark, list(enumerate(texts))).select(
        "text", model.assess("text").alias("found")
    )
    return as_dict(assessed_df, "text", "found")


def test_model_learns_terms_and_handles_misspellings_and_context(spark):
    rng = random.Random(7)
    clean_texts = [
        f"{generate_text(rng, 6)} A closer look at the snarfly lower shelf."
        for _ in range(160)
    ]
    toxic_texts = [
        f"{generate_text(rng, 3)} {rng.choice(INVENTED_INSULTS)} {generate_text(rng, 3)}"
        for _ in range(40)
    ]
    near_duplicates = [f"{toxic_texts[0]} Harmless {i}" for i in range(100)]
    docs_df = documents(
        spark, list(enumerate(clean_texts + toxic_texts + near_duplicates))
    )
    model = fit_toxicity_model(
        docs_df,
        create_labels_df(
            spark, [(doc_id, int(doc_id >= 160)) for doc_id in range(300)]
        ),
    )
    assert set(INVENTED_INSULTS) < set(model.terms) and "harmless" not in model.terms

    expected_toxic = {
        "What a Snarfle!": True,
        "what a grumbelwort": True,
        "such a pl0nkh3ad": True,
        "go away,id*ot": True,
        '"Fine" you snarfle "really"': True,
        'They called the referee "a complete snarfle" on air.': False,
        "The word «plonkhead» is rude.": False,
        "A snarfly and lower shelf is closer.": False,
    }
    assessments = assess_texts(spark, model, expected_toxic)
    assert {
        text: assessments[text].score >= 0.3 for text in expected_toxic
    } == expected_toxic
    assert assessments["what a grumbelwort"].terms == ["grumbelwort"]


def test_large_learned_lexicon_is_not_truncated(spark):
    rng = random.Random(8)
    insults = [
        *map("".join, islice(product(ascii_lowercase, repeat=4), 50_000)),
        *INVENTED_INSULTS,
    ]
    texts = [" ".join(rng.sample(insults, len(insults))) for _ in range(4)] + [
        generate_text(rng, 3) for _ in range(100)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 4)) for doc_id in range(len(texts))]
    )
    model = fit_toxicity_model(documents(spark, list(enumerate(texts))), labels_df)
    clean_words = " ".join(texts[4:]).lower().replace(".", "").split()
    assert len(set(insults).difference(model.terms, clean_words)) == 0
    assert assess_texts(spark, model, ["such a plonkhaad"])[
        "such a plonkhaad"
    ].terms == ["plonkhaad"]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (4, 0), (4, 0), (5, None), (None, 1), (2**62, 0), (99, 1)]]
)
def test_scores_edge_case_rows_with_seed_terms_only(spark, labels):
    docs_df = documents(spark, [*edge_case_rows(), (8, "You stupid idiot, you moron.")])
    model = fit_toxicity_model(docs_df, create_labels_df(spark, labels))
    assert model.terms == sorted(SEED_TERMS)
    scores = docs_df.select("doc_id", model.assess("text").score).collect()
    assert len(scores) == len(edge_case_rows()) + 1
    assert all(
        0 <= score <= 1 and (score >= 0.3) == (doc_id == 8) for doc_id, score in scores
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        docs_df.select(
            fit_toxicity_model(
                docs_df, create_labels_df(spark, [(1, 1)]), seeds=()
            ).assess("text")
        ).collect()
        == []
    )


def test_held_out_precision_and_recall_without_label_leakage(spark, large, output):
    scores_df = materialize(queries.toxicity_scores(spark, large))
    held_out = as_dict(scores_df.filter("held_out"), "doc_id", "predicted")
    assert set(held_out) == get_held_out_ids(large, 2, 4)
    labels = read_sample_rows(large, "labels", "doc_id", "toxic")
    predicted, actual = np.array(
        [(held_out[doc_id], label) for doc_id, label in labels if doc_id in held_out],
        bool,
    ).T
    # 5% of the sample's toxic documents are junk text with no abusive terms left to detect.
    assert predicted[actual].mean() >= 0.95 and actual[predicted].mean() >= 0.95

    flipped_scores_df = queries.toxicity_scores(
        spark, copy_with_flipped_held_out_labels(large, output, set(held_out))
    )
    assert as_dict(flipped_scores_df, "doc_id", "score") == pytest.approx(
        as_dict(scores_df, "doc_id", "score"), abs=1e-6
    )
