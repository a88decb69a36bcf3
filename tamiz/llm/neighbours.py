"""Approximate nearest neighbour search over balanced posting lists, based on SPANN (Chen et al., 2021).

Balanced cluster centroids are fitted on a bounded sample and kept in an in-memory graph. Each vector is
assigned to its nearest centroid's posting list, and replicated to a few more if it is near a boundary.
A query searches the graph and probes only the lists whose centroids are within a distance ratio of the
nearest. The beam width and ratio are tuned against brute-force search, so recall holds on any distribution.

The posting lists are concatenated and split into equal-sized shards, so a skewed list spans several shards.
Each task searches one shard for a bounded number of queries and returns at most k rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.literals import array_literal
from tamiz.llm import ragged
from tamiz.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    split_row_blocks,
    squared_distances,
)
from tamiz.llm.documents import sample_by_hash
from tamiz.llm.tasks import cache_per_worker
from tamiz.operators.joins import LookupTable, lookup_join
from tamiz.runtime.scratch import materialize, materialize_and_release_shuffle
from tamiz.sources.tables import local_table

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_ASSIGNMENT_BEAM_WIDTH = 24
_QUERIES_PER_TASK = 2048


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the index layout, training sample and tuning.

    Posting lists target `list_size` vectors, and grow larger once there are `max_lists` of them. A vector
    is stored in up to `replicas` lists, whose centroids are at most `replica_ratio` times as far as its
    nearest. The sample holds at most `sample_cells` scalar values. Exact search on `tuning_queries` of its
    vectors determines the pruning settings that reach the target `recall` at `k`.
    A shard holds about `shard_cells` scalar values.
    """

    k: int = 10
    recall: float = 0.98
    list_size: int = 64
    max_lists: int = 16_384
    replicas: int = 4
    replica_ratio: float = 1.1
    sample_cells: int = 2**23
    tuning_queries: int = 512
    shard_cells: int = 2**20
    seed: int = 0


class PruningSettings(NamedTuple):
    """Query-time pruning parameters and the `recall` measured during tuning.

    A query finds its `beam` nearest centroids and probes those within `ratio` times the smallest distance.
    """

    beam: int
    ratio: float
    recall: float


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the `vec_id` and `vector` of valid rows, deduplicated by id.

    Drops rows with a null id, and embeddings that are null, all zero, or contain a null or non-finite
    value. For duplicate ids, the lexicographically smallest vector is kept. Other columns
    are ignored.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("vector"))


class PostingIndex:
    """Euclidean distance index over all valid vectors in `embeddings` (see `select_valid_vectors`).

    Vectors whose dimension differs from the most common one are ignored, both when indexing and as queries.
    """

    def __init__(
        self, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ):
        self.spark = embeddings.sparkSession
        self.settings = settings
        vectors = materialize_and_release_shuffle(select_valid_vectors(embeddings))
        dimension_counts = vectors.groupBy(
            F.array_size("vector").alias("length")
        ).count()
        self.dimensions, self.size = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if not self.size:
            return
        vectors = vectors.filter(F.array_size("vector") == self.dimensions)

        sample = sample_by_hash(
            vectors, "vec_id", max(settings.sample_cells // self.dimensions, 2)
        ).toArrow()
        sample = sample.sort_by("vec_id").take(
            np.random.default_rng(settings.seed).permutation(len(sample))
        )
        points = ragged.to_matrix(sample["vector"].combine_chunks())
        # Training vectors are closer to their centroids than held-out ones, so need a larger ratio but a narrower beam.
        n_tuning = settings.tuning_queries
        is_train = np.ones(len(points), bool)
        is_train[: min(n_tuning // 2, len(points) // 3)] = False
        n_lists = min(-(-self.size // settings.list_size), settings.max_lists)
        self.graph = graph = CentroidGraph(
            fit_balanced_centroids(points[is_train], n_lists, settings.seed)
        )
        self._shared_graph = cache_per_worker(self.spark, lambda: graph)

        self.vectors = materialize(self._with_lists(vectors))
        self.list_sizes = np.zeros(len(graph.centroids), np.int64)
        for list_id, count in (
            self.vectors.select(F.explode("lists").alias("list"))
            .groupBy("list")
            .count()
            .collect()
        ):
            self.list_sizes[list_id] = count
        self.pruning = self._tune(
            sample["vec_id"].to_numpy()[:n_tuning],
            points[:n_tuning],
            is_train[:n_tuning],
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate k nearest neighbours of each valid query vector, excluding its own id.

        Columns: `query_id`, `rank` (1-based), `vec_id` and `score`, the exact distance in double precision.
        Ties go to the smaller id. An empty index returns no rows. Queries are filtered by `select_valid_vectors`.
        """
        if not self.size:
            return local_table(self.spark, [], _RESULT_SCHEMA)
        k = self.settings.k
        shard_size = max(self.settings.shard_cells // self.dimensions, 1)
        queries = select_valid_vectors(queries).filter(
            F.array_size("vector") == self.dimensions
        )
        probes = materialize(self._probes(queries, shard_size))

        start, size = (
            array_literal(values.tolist(), "bigint")[F.col("list")]
            for values in self._list_slots()
        )
        shard = F.floor((start + F.pmod(F.xxhash64("vec_id"), size)) / shard_size)
        postings = self.vectors.select(
            "vec_id", "vector", F.explode("lists").alias("list")
        ).withColumn("shard", shard)
        # Salt hot shards across several tasks. Shards with no probes are not shuffled.
        tasks = LookupTable(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("tasks")
            )
        )
        all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tasks") - 1))
        postings = (
            lookup_join(postings, tasks, ["shard"])
            .withColumn("task", all_salts)
            .drop("tasks")
        )
        query_salt = F.pmod(F.xxhash64("query_id"), F.col("tasks"))
        probes = (
            lookup_join(probes, tasks, ["shard"])
            .withColumn("task", query_salt)
            .drop("tasks")
        )

        shards = probes.groupBy("shard", "task").cogroup(
            postings.groupBy("shard", "task")
        )
        candidates = shards.applyInArrow(
            lambda left, right: _search_shard(left, right, k),
            "query_id bigint, vec_id bigint, score double",
        )
        # A neighbour found in several shards takes a single rank. The rank filter also runs before the shuffle.
        rank = (
            F.dense_rank()
            .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
            .alias("rank")
        )
        return (
            candidates.select("query_id", rank, "vec_id", "score")
            .filter(F.col("rank") <= k)
            .distinct()
        )

    def _list_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each list within the concatenated posting lists."""
        return ragged.lengths_to_bounds(self.list_sizes)[:-1], self.list_sizes

    def _with_lists(self, vectors: DataFrame) -> DataFrame:
        get_graph = self._shared_graph
        settings = self.settings

        @F.arrow_udf("array<int>")
        def assign_lists(batch: pa.Array) -> pa.Array:
            nodes, distances = get_graph().search(
                ragged.to_matrix(batch), max(_ASSIGNMENT_BEAM_WIDTH, settings.replicas)
            )
            is_member = distances <= settings.replica_ratio * distances[:, :1]
            is_member[:, settings.replicas :] = False
            return ragged.to_lists(
                nodes[is_member].astype(np.int32),
                ragged.lengths_to_bounds(is_member.sum(axis=1)),
            )

        return vectors.withColumn("lists", assign_lists("vector"))

    def _tune(
        self, query_ids: np.ndarray, queries: np.ndarray, query_groups: np.ndarray
    ) -> PruningSettings:
        """Find the most aggressive pruning that still meets the target recall for every query group."""
        n_lists = len(self.graph.centroids)
        k = self.settings.k
        if self.size == 1:
            return PruningSettings(n_lists, np.inf, 1.0)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = ragged.to_matrix(batch["vector"])
                ids = batch["vec_id"].to_numpy()
                query_idx, vec_idx, scores = find_nearest_neighbours(
                    queries, query_ids, vectors, ids, k
                )
                lists = batch["lists"].take(vec_idx)
                yield pa.record_batch(
                    {
                        "query": query_idx,
                        "vec_id": ids[vec_idx],
                        "score": scores,
                        "lists": lists,
                    }
                )

        exact = self.vectors.mapInArrow(
            brute_force_search,
            "query bigint, vec_id bigint, score double, lists array<int>",
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy("score", "vec_id")
        )
        ground_truth = (
            exact.withColumn("rank", rank)
            .filter(F.col("rank") <= k)
            .select("query", "lists")
            .collect()
        )

        pair_groups = query_groups[[i for i, _ in ground_truth]]
        # Allocate half of the allowed recall loss to the beam width and the rest to the distance ratio.
        beam = min(_ASSIGNMENT_BEAM_WIDTH, n_lists)
        min_beam_recall = (1 + self.settings.recall) / 2
        while True:
            nodes, distances = self.graph.search(queries, beam)
            ratios = _compute_distance_ratios(distances)
            min_ratios = np.array(
                [
                    ratios[i][np.isin(nodes[i], lists)].min(initial=np.inf)
                    for i, lists in ground_truth
                ]
            )
            by_group = [
                min_ratios[pair_groups == group] for group in np.unique(pair_groups)
            ]
            if (
                all(
                    np.isfinite(values).mean() >= min_beam_recall for values in by_group
                )
                or beam == n_lists
            ):
                ratio = float(
                    max(
                        np.quantile(values, self.settings.recall, method="higher")
                        for values in by_group
                    )
                )
                return PruningSettings(beam, ratio, float((min_ratios <= ratio).mean()))
            beam = min(2 * beam, n_lists)

    def _probes(self, queries: DataFrame, shard_size: int) -> DataFrame:
        """Return one row per query and shard, with the posting `lists` to probe in that shard."""
        get_graph, pruning, (starts, sizes) = (
            self._shared_graph,
            self.pruning,
            self._list_slots(),
        )
        # This many postings guarantee k distinct vectors besides the query, even at maximum replication.
        min_postings = (self.settings.k + 1) * self.settings.replicas

        def build_probes(batch: pa.RecordBatch) -> pa.RecordBatch:
            nodes, distances = get_graph().search(
                ragged.to_matrix(batch["vector"]), pruning.beam
            )
            below_min = np.cumsum(sizes[nodes], axis=1) - sizes[nodes] < min_postings
            query_idx, beam_idx = np.nonzero(
                ((_compute_distance_ratios(distances) <= pruning.ratio) | below_min)
                & (sizes[nodes] > 0)
            )
            lists = nodes[query_idx, beam_idx]
            first_shard = starts[lists] // shard_size
            n_shards = (
                (starts[lists] + sizes[lists] - 1) // shard_size - first_shard + 1
            )
            columns = [
                query_idx.repeat(n_shards),
                ragged.concat_ranges(first_shard, n_shards),
                lists.repeat(n_shards),
            ]
            probes = pa.table(columns, ["row", "shard", "list"])
            grouped = probes.group_by(["row", "shard"], use_threads=False).aggregate(
                [("list", "list")]
            )
            rows, shards, probed_lists = (
                grouped[name].combine_chunks() for name in ("row", "shard", "list_list")
            )
            ids = batch["vec_id"].take(rows)
            vectors = batch["vector"].take(rows)
            return pa.record_batch(
                {
                    "query_id": ids,
                    "query": vectors,
                    "shard": shards,
                    "lists": probed_lists,
                }
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            max_shards = (
                int(np.sort(sizes)[-pruning.beam :].sum()) // shard_size
                + 2 * pruning.beam
            )
            for batch in batches:
                cells_per_query = max_shards * len(batch["vector"][0])
                yield from (
                    build_probes(batch[block])
                    for block in split_row_blocks(len(batch), cells_per_query)
                )

        vector_type = queries.schema["vector"].dataType.simpleString()
        return queries.mapInArrow(
            route_queries,
            f"query_id bigint, query {vector_type}, shard bigint, lists array<bigint>",
        )


def _compute_distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Divide each row's distances by its first. Ratios stay finite even when a query coincides with a centroid."""
    epsilon = 1e-9 * distances[:, -1:] + np.finfo(float).tiny
    return np.maximum(distances, epsilon) / np.maximum(distances[:, :1], epsilon)


def find_nearest_neighbours(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and exact distances for each query's k nearest neighbours.

    A query's own id is excluded. Matrix multiplication selects candidates with a tolerance for
    floating-point error, and the candidates are then re-ranked by exact distance.
    """
    results, kth = [], min(k, len(vectors)) - 1
    for block in split_row_blocks(len(queries), len(vectors)):
        batch = queries[block]
        approx_sq_dist = np.where(
            query_ids[block, None] == ids, np.inf, squared_distances(batch, vectors)
        )
        tolerance = 1e-12 * ((batch**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1))
        threshold = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth, None]
        query_idx, vec_idx = np.nonzero(
            (approx_sq_dist - tolerance <= threshold) & np.isfinite(approx_sq_dist)
        )
        scores = np.empty(len(query_idx))
        for pairs in split_row_blocks(len(query_idx), vectors.shape[1]):
            scores[pairs] = np.sqrt(
                ((batch[query_idx[pairs]] - vectors[vec_idx[pairs]]) ** 2).sum(axis=1)
            )
        top_k = _top_k_indices(query_idx, ids[vec_idx], scores, k)
        results.append((query_idx[top_k] + block.start, vec_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the k lowest-scoring distinct ids for each query."""
    order = np.lexsort((ids, scores, query_idx))
    is_duplicate = (np.diff(query_idx[order], prepend=-1) == 0) & (
        np.diff(ids[order], prepend=0) == 0
    )
    order = order[~is_duplicate]
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


def _search_shard(probes: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    query_ids = probes["query_id"].to_numpy()
    ids = postings["vec_id"].to_numpy()
    if len(probes) and len(postings):
        queries, vectors = (
            ragged.to_matrix(col.combine_chunks())
            for col in (probes["query"], postings["vector"])
        )
        probed_lists, bounds = ragged.from_lists(probes["lists"].combine_chunks())
        probe_rows = ragged.owners(bounds)
        lists = postings["list"].to_numpy()
        for list_id in np.intersect1d(probed_lists, lists):
            query_rows = probe_rows[probed_lists == list_id]
            vec_rows = np.flatnonzero(lists == list_id)
            query_idx, vec_idx, scores = find_nearest_neighbours(
                queries[query_rows],
                query_ids[query_rows],
                vectors[vec_rows],
                ids[vec_rows],
                k,
            )
            results.append((query_rows[query_idx], vec_rows[vec_idx], scores))
    query_idx, vec_idx, scores = map(np.concatenate, zip(*results, strict=True))
    top_k = _top_k_indices(query_idx, ids[vec_idx], scores, k)
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[vec_idx[top_k]],
            "score": scores[top_k],
        }
    )
