"""Tests for the vector index against brute-force nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tamiz.llm import queries, ragged
from tamiz.llm.centroids import CentroidGraph, fit_balanced_centroids, squared_distances
from tamiz.llm.neighbours import IndexSettings, PostingIndex
from tamiz.runtime.scratch import materialize
from tamiz.sources.tables import read_table
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_rows


def recall(neighbours, vectors, query_ids):
    """Return recall@10 for `neighbours`, asserting that their scores and ranks are exact."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = 0
    assert len(neighbours) == 10 * len(query_ids)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        distance_by_id = dict(zip(ids.tolist(), distances, strict=True))
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distance_by_id[row.vec_id] for row in rows], rel=1e-12
        )
        ground_truth = [
            vec_id
            for vec_id in ids[np.lexsort((ids, distances))[:11]]
            if vec_id != query_id
        ][:10]
        hits += len({row.vec_id for row in rows} & set(ground_truth))
    return hits / len(neighbours)


def test_search_has_high_recall_on_sample_embeddings(spark, large):
    vectors = dict(read_sample_rows(large, "embeddings", "vec_id", "embedding"))
    result = queries.nearest_embeddings(spark, large)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result.collect(),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 100 == 0],
        )
        >= 0.96
    )


def test_tuned_index_has_high_recall_on_training_vectors(spark, large):
    vectors = dict(read_sample_rows(large, "embeddings", "vec_id", "embedding"))
    embeddings = read_table(spark, large, "embeddings")
    neighbours = (
        PostingIndex(embeddings, IndexSettings(list_size=16))
        .search(embeddings.filter("vec_id % 10 = 0"))
        .collect()
    )
    assert (
        recall(neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0])
        >= 0.965
    )


def test_prunes_clusters_and_shards_lists_skewed_by_duplicate_vectors(
    spark, without_broadcast
):
    rng = np.random.default_rng(0)
    centres = 3 * rng.standard_normal((60, 16))
    matrix = (
        centres[rng.integers(0, 60, 6000)] + rng.standard_normal((6000, 16))
    ).astype("f4")
    matrix[::3] = matrix[0]
    table = pa.table(
        {"vec_id": np.arange(6000), "embedding": ragged.from_matrix(matrix)}
    )
    embeddings = materialize(spark.createDataFrame(table))
    index = PostingIndex(
        embeddings, IndexSettings(sample_cells=16 * 3000, shard_cells=16 * 500)
    )

    assert (
        index.vectors.filter(F.array_size("lists").between(1, 4)).count()
        == 6000
        < index.list_sizes.sum()
    )
    assert (
        index.pruning.beam < len(index.list_sizes) / 2
        and index.list_sizes.max() > 3 * 500
    )
    neighbours = index.search(embeddings.filter("vec_id % 20 = 0")).collect()
    assert recall(neighbours, dict(enumerate(matrix)), range(0, 6000, 20)) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (9, [1, 1]),
        (3, [1, 2]),
        (-4, [2, 1]),
        (5, [1, 1]),
        (5, [1, 1]),
        (3, [7, 7]),
        (8, [3e38, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    rows = [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 100)]
    embeddings = make_df(spark, "vec_id bigint, embedding array<float>", rows)
    embeddings = embeddings.withColumns({"vector": F.lit(0), "lists": F.lit(0)})
    neighbours = PostingIndex(embeddings).search(embeddings.filter("vec_id >= 9"))
    expected = [
        (9, 1, 5, 0.0),
        (9, 2, -4, 1.0),
        (9, 3, 3, 1.0),
        (9, 4, 8, float(np.float32(3e38))),
    ]
    assert_same_rows(neighbours.collect(), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_with_fewer_than_two_vectors(spark, rows):
    embeddings = make_df(spark, "vec_id bigint, embedding array<float>", rows)
    assert PostingIndex(embeddings).search(embeddings).collect() == []


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroids():
    rng = np.random.default_rng(1)
    sample = rng.standard_normal((20_000, 8))
    query_vectors = rng.standard_normal((300, 8))
    centroids = fit_balanced_centroids(sample, 500, seed=0)
    assert (
        np.bincount(squared_distances(sample, centroids).argmin(axis=1)).max()
        < 2.5 * 40
    )
    nodes, _ = CentroidGraph(centroids).search(query_vectors, 16)
    assert (
        nodes[:, :4]
        == np.argsort(squared_distances(query_vectors, centroids), axis=1)[:, :4]
    ).mean() > 0.99
