"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison. Texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tamiz.llm import queries
from tamiz.llm.incidence import find_connected_components, count_overlaps
from tamiz.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.building import as_dict
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_other_columns_are_untouched,
    documents,
    edge_case_rows,
    words,
)


def shingles(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(zip(*(tokens[shift:] for shift in range(min(width, len(tokens))))))


def brute_force_clusters(rows, width, threshold):
    """Yield (document ID, shingle count, representative ID, component ID, link count) for each row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    adjacency = {idx: set() for idx in range(len(rows))}
    for a, b in combinations(
        [idx for idx in adjacency if shingle_sets[idx] and rows[idx][0] is not None], 2
    ):
        if len(shingle_sets[a] & shingle_sets[b]) >= Fraction(str(threshold)) * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    for idx, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {idx}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        representative_id = min(
            rows[node][0] for node in visited if shingle_sets[node] == shingle_sets[idx]
        )
        yield doc_id, len(shingle_sets[idx]), representative_id, min(
            rows[node][0] for node in visited
        ), len(adjacency[idx])


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def generate_near_duplicates():
    """Generate a large near-duplicate cluster, an edit chain, texts sharing a passage, and short small-vocabulary texts."""
    rng = random.Random(3)
    base = words(rng, 90)
    chain = [words(rng, 70)]
    passage = words(rng, 40)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(120)
    ] + chain
    texts += [passage + words(rng, rng.randint(0, 25)) for _ in range(40)]
    texts += [rng.choices("abc", k=rng.randint(1, 9)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "block_cells"), [(3, 0.8, 1000), (1, 0.5, 2**17)]
)
def test_groups_link_counts_and_pairs_match_brute_force(
    spark, width, threshold, block_cells
):
    rows = generate_near_duplicates()
    join = JaccardJoin(documents(spark, rows), width, threshold, block_cells)
    expected = list(brute_force_clusters(rows, width, threshold))
    assert_same_rows(join.groups(count_links=True).drop("variant").collect(), expected)
    assert_same_rows(
        join.groups().drop("variant").collect(), [row[:-1] for row in expected]
    )

    shingle_sets = {row[2]: shingles(rows[row[2]][1], width) for row in expected}
    pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    ]
    expected_links = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap >= Fraction(str(threshold)) * union_size
    ]
    assert_same_rows(join.links().collect(), expected_links)


def test_handles_edge_case_rows(spark, without_broadcast):
    groups = JaccardJoin(documents(spark, edge_case_rows())).groups(count_links=True)
    assert_same_rows(
        groups.drop("variant").collect(), brute_force_clusters(edge_case_rows(), 5, 0.8)
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_dedup_uses_inclusive_threshold_and_keeps_one_document_per_group(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        make_numbered_text("a", 23),
        make_numbered_text("A", 20),
        make_numbered_text("b", 23),
        make_numbered_text("b", 19),
        "É x",
        "é x",
        "É\tX",
        "",
        "",
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, list(enumerate(texts))), width=4, threshold=0.85
    )
    assert as_dict(deduplicated_df, "doc_id", "text") == {
        doc_id: texts[doc_id] for doc_id in (0, 2, 3, 4, 5, 7, 8)
    }
    assert_other_columns_are_untouched(deduplicated_df.collect())


def test_corpus_results_match_reference_sql(spark, medium):
    assert_matches_sql(
        queries.similar_documents(spark, medium), queries.SIMILAR_DOCUMENTS_SQL, medium
    )


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    density = np.repeat([0.01, 0.6], 700)
    left, right = (
        np.random.default_rng(num_rows).random((num_rows, len(density))) < density
        for num_rows in (150, 220)
    )
    nonzero_indices = [
        pa.array([np.flatnonzero(row) for row in matrix]) for matrix in (left, right)
    ]
    assert (count_overlaps(*nonzero_indices) == left.astype(int) @ right.T).all()


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(np.arange(2, 500))
    assert find_connected_components(500, chain[:-1], chain[1:]).tolist() == [
        0,
        1,
        *[2] * 498,
    ]
