"""Exact Jaccard self-join, computed as a blocked product of the document/n-gram incidence matrix and its transpose.

Sets of sizes x and y can reach similarity t only if their overlap is at least t / (1 + t) * (x + y), and
hence at least t * x. These bounds prune the product without losing any similar pair (link).

1. Deduplicate identical sets into one row. Prune rows with more than (1 - t) * x n-grams unique to them.
2. Sort columns by exact frequency, ascending. The first column shared by two similar rows must fall in a
   prefix of that order (prefix filter), and its position bounds the other row's size (positional filter).
3. Group rows that share prefix columns, and split the groups into blocks of bounded size. Keep only the
   tiles (block pairs) that share a prefix column and satisfy the size bounds.
4. Each task multiplies a tile's full rows, keeps the pairs that meet the overlap bound, and returns one
   row per matrix row. Links are emitted as a spanning forest rather than as all pairs.

Any number of exact duplicates costs one row, and frequent n-grams sort too late to generate candidates.
Large near-duplicate clusters are spread across tiles, most of which are skipped if only groups are needed.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tamiz.llm import ragged
from tamiz.llm.documents import ROW_KEY, select_keyed_texts, drop_flagged_documents
from tamiz.llm.incidence import find_connected_components, count_overlaps
from tamiz.llm.tasks import map_texts
from tamiz.llm.words import TokenizedTexts
from tamiz.operators.graphs import connected_components
from tamiz.operators.joins import lookup_join, salted_join
from tamiz.runtime.scratch import (
    materialize,
    materialize_counting,
    materialize_and_release_shuffle,
)

# Approximate cap on rows per block, even for tiny sets. This bounds the size of a tile's overlap matrix.
_BLOCK_ROWS = 1024
# Probing this multiple of the fraction 1 - t of all columns finds enough unique n-grams to prune a typical text.
_PROBE_MARGIN = 2
_DOCUMENT_SCHEMA = "doc_id bigint, variant bigint, size bigint, digest binary"
_PROBE_SCHEMA = "doc_id bigint, grams array<bigint>"
_FOREST_SCHEMA = "node bigint, parent bigint, links bigint"


class JaccardJoin:
    """Find links in `docs`: pairs whose `width`-word shingle sets have Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `width` words is one
    shingle. Null or blank texts and rows with a null id never match. Each row counts as a document,
    even if its id is duplicated; other columns are ignored, and empty input gives empty output.
    Shingles are compared by 64-bit hash, whole sets by 128-bit hash, and the threshold is treated as
    an exact decimal. A block holds about `block_cells` n-grams, or a single very long text.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_cells: int = 2**17,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )
        self._width = width
        self._block_cells = block_cells
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = select_keyed_texts(docs)
        self._documents = materialize(
            map_texts(
                texts, partial(_fingerprint_shingle_sets, width), _DOCUMENT_SCHEMA
            )
        )
        self._sets = materialize_and_release_shuffle(self._linkable_sets(texts))
        self._rows = materialize_and_release_shuffle(self._matrix_rows(texts))
        self._prefixes = materialize_and_release_shuffle(self._prefix_cells())

    def groups(self, count_links: bool = False) -> DataFrame:
        """Return one row per document: `doc_id`, `variant`, `n_shingles`, `representative_id` and `component_id`.

        The last two are the smallest ids with an identical set and in the connected component, respectively.
        `count_links` adds `n_links`, the number of other similar documents, and requires computing every tile.
        """
        assignments, n_in_large_groups = self._place(self._leaders())
        if n_in_large_groups and not count_links:
            initial_forest = self._forest(self._tiles_of_first_blocks(assignments))
            assignments, _ = self._place(
                self._set_connected_apart(
                    assignments, connected_components(initial_forest)
                )
            )
            forest = initial_forest.unionByName(self._forest(self._tiles(assignments)))
        else:
            forest = self._forest(self._tiles(assignments))

        roots = connected_components(forest).withColumnRenamed("node", "set_id")
        sets = materialize(
            self._sets.join(roots, "set_id", "left").withColumn(
                "root", F.coalesce("root", "set_id")
            )
        )
        sets = lookup_join(
            sets,
            sets.groupBy("root").agg(F.min("doc_id").alias("component_id")),
            ["root"],
        )
        output_columns = {
            "representative_id": F.col("doc_id"),
            "component_id": F.col("component_id"),
        }
        if count_links:
            link_counts = forest.groupBy(F.col("node").alias("set_id")).agg(
                F.sum("links").alias("links")
            )
            sets = sets.join(link_counts, "set_id", "left").fillna(0, ["links"])
            output_columns["n_links"] = F.col("links") + F.col("copies") - 1
        by_digest = sets.select(
            "digest", *[column.alias(name) for name, column in output_columns.items()]
        )
        defaults = {
            "representative_id": F.col("doc_id"),
            "component_id": F.col("doc_id"),
            "n_links": F.lit(0),
        }
        return lookup_join(self._documents, by_digest, ["digest"], "left").select(
            *ROW_KEY,
            F.col("size").alias("n_shingles"),
            *[F.coalesce(name, defaults[name]).alias(name) for name in output_columns],
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets: representatives `left_id` <= `right_id`, `overlap`, `similarity`."""
        tiles = self._with_rows(self._tiles(self._place(self._leaders())[0]))
        schema = "left_id bigint, right_id bigint, overlap bigint, similarity double"
        threshold = self._threshold
        return tiles.applyInArrow(
            lambda tile: _build_tile_pairs(tile, threshold), schema
        )

    def _least_overlap(self, size_col: str) -> Column:
        """Return the minimum required overlap, ceil(t * size)."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(
            f"({size_col} * {numerator} + {denominator - 1}) div {denominator}"
        )

    def _linkable_sets(self, texts: DataFrame) -> DataFrame:
        """Return the distinct candidate sets, each with a `set_id`, its smallest row key and its number of `copies`.

        N-grams unique to one document are counted in only part of the hash range. This gives a lower
        bound, which is sufficient to prune a set, at a fraction of the shuffle cost.
        """
        probe_fraction = min(_PROBE_MARGIN * (1 - self._threshold), 1)
        probed = map_texts(
            texts.drop("variant"),
            partial(_select_probe_shingles, self._width, probe_fraction),
            _PROBE_SCHEMA,
        )
        singleton_ngrams = (
            probed.select("doc_id", F.explode("grams").alias("gram"))
            .groupBy("gram")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("holders") == 1)
        )
        # Summing over an id's rows keeps the bound valid when one id has several texts.
        pruned_docs = (
            singleton_ngrams.unionByName(
                self._documents.select("doc_id", "size"), allowMissingColumns=True
            )
            .groupBy("doc_id")
            .agg(
                (F.sum("size") - F.count("holders")).alias("shared"),
                F.min("size").alias("smallest"),
            )
            .filter(F.col("shared") < self._least_overlap("smallest"))
        )
        return (
            self._documents.filter(F.col("digest").isNotNull())
            .join(pruned_docs, "doc_id", "anti")
            .groupBy("digest")
            .agg(F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("copies"))
            .select(
                F.monotonically_increasing_id().alias("set_id"),
                "digest",
                "first.*",
                "copies",
            )
        )

    def _matrix_rows(self, texts: DataFrame) -> DataFrame:
        candidates = texts.join(
            self._sets.drop("digest").hint("merge"), list(ROW_KEY)
        ).drop("variant")
        schema = "set_id bigint, doc_id bigint, copies bigint, size bigint, grams array<bigint>"
        return map_texts(
            candidates, partial(_build_matrix_rows, self._width), schema
        ).dropDuplicates(["set_id"])

    def _prefix_cells(self) -> DataFrame:
        """Return each row's prefix n-grams, with the maximum size (`reach`) of a match that first overlaps there."""
        cells = self._rows.select("set_id", "size", F.explode("grams").alias("gram"))
        ngram_counts = materialize_and_release_shuffle(
            cells.groupBy("gram").count().filter(F.col("count") > 1)
        )
        ngrams_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "gram"))
        ).gram
        prefix_length = F.greatest(
            F.col("shared") - self._least_overlap("size") + 1, F.lit(0)
        ).cast("int")
        numerator, denominator = self._threshold.as_integer_ratio()
        max_match_size = F.expr(
            f"(shared - place) * {numerator + denominator}L div {numerator} - size"
        )
        return (
            salted_join(cells, ngram_counts, ["gram"], key_counts=ngram_counts)
            .groupBy("set_id", "size")
            .agg(ngrams_by_frequency.alias("grams"), F.count("*").alias("shared"))
            .select(
                "set_id",
                "size",
                "shared",
                F.posexplode(F.slice("grams", 1, prefix_length)).alias("place", "gram"),
            )
            .select("gram", "set_id", "size", max_match_size.alias("reach"))
        )

    def _leaders(self) -> DataFrame:
        """Give each candidate row a `group` (the smallest `set_id` sharing a prefix n-gram) and a size in `cells`."""
        ngram_stats = self._prefixes.groupBy("gram").agg(
            F.min("set_id").alias("head"), F.count("*").alias("count")
        )
        ngram_stats = materialize(ngram_stats.filter(F.col("count") > 1))
        n_cells = F.greatest(F.max("size"), F.lit(self._block_cells // _BLOCK_ROWS))
        shared_prefixes = salted_join(
            self._prefixes, ngram_stats.drop("count"), ["gram"], key_counts=ngram_stats
        )
        return materialize(
            shared_prefixes.groupBy("set_id").agg(
                F.min("head").alias("group"), n_cells.alias("cells")
            )
        )

    def _place(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Hash each member to a `block` of its group's `blocks`; also count members of groups with over two blocks."""
        n_blocks = F.least(
            F.ceil(F.sum("cells") / self._block_cells), F.count("*")
        ).alias("blocks")
        with_block_counts = lookup_join(
            members, members.groupBy("group").agg(n_blocks), ["group"]
        )
        block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
        assignments, counts = materialize_counting(
            with_block_counts.withColumn("block", block), large=F.col("blocks") > 2
        )
        return assignments, counts["large"]

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Replicate each row for every block (`other_group`, `other_block`) that its block must be multiplied with."""
        group_stats = (
            self._prefixes.join(assignments, "set_id")
            .groupBy("gram", "group", "blocks")
            .agg(
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
                F.count("*").alias("rows"),
            )
        )
        other_stats = group_stats.select(
            "gram",
            *[F.col(name).alias(f"other_{name}") for name in group_stats.columns[1:]],
        )
        within_size_bounds = (F.col("size") <= F.col("other_reach")) & (
            F.col("other_size") <= F.col("reach")
        )
        # Pair a group with itself only if two of its rows share the n-gram and it isn't known to be connected.
        needs_comparison = (F.col("group") != F.col("other_group")) | (
            (F.col("rows") > 1) & (F.col("group") >= 0)
        )
        candidates = group_stats.join(other_stats, "gram").filter(
            within_size_bounds & needs_comparison
        )
        group_pairs = candidates.select(
            "group", "other_group", "other_blocks"
        ).distinct()
        other_block = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col("other_blocks") - 1)
        )
        return lookup_join(assignments, group_pairs, ["group"]).withColumn(
            "other_block", other_block
        )

    def _tiles_of_first_blocks(self, assignments: DataFrame) -> DataFrame:
        """Like `_tiles`, but pair each block of a large group only with its first, so the tile count is linear."""
        last_block = F.when(F.col("block") == 0, F.col("blocks") - 1).otherwise(0)
        large_groups = assignments.filter(F.col("blocks") > 2).withColumn(
            "other_group", F.col("group")
        )
        return large_groups.withColumn(
            "other_block", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block))
        )

    def _set_connected_apart(
        self, assignments: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Move each component that fills a block into its own group, with a negative id to mark it as connected."""
        with_roots = materialize(
            assignments.join(
                roots.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
        )
        sizes = (
            with_roots.filter(F.col("root").isNotNull())
            .groupBy("root")
            .agg(F.sum("cells").alias("filled"))
        )
        large_components = sizes.filter(F.col("filled") >= self._block_cells).select(
            "root", (-1 - F.col("root")).alias("own")
        )
        group = F.coalesce("own", "group").alias("group")
        return lookup_join(with_roots, large_components, ["root"], "left").select(
            "set_id", group, "cells"
        )

    def _with_rows(self, tiles: DataFrame) -> GroupedData:
        """Group matrix rows by tile, flagging each as in the left block, the right block, or both (diagonal tiles)."""
        block = F.struct("group", "block")
        other_block = F.struct(
            F.col("other_group").alias("group"), F.col("other_block").alias("block")
        )
        tile = F.struct(
            F.least(block, other_block).alias("left"),
            F.greatest(block, other_block).alias("right"),
        ).alias("tile")
        tile_members = tiles.select(
            "set_id",
            tile,
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
        )
        return tile_members.join(self._rows.hint("merge"), "set_id").groupBy("tile")

    def _forest(self, tiles: DataFrame) -> DataFrame:
        threshold = self._threshold
        return materialize(
            self._with_rows(tiles).applyInArrow(
                lambda tile: _build_tile_forest(tile, threshold), _FOREST_SCHEMA
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping rows with the smallest id in their `JaccardJoin` component or with a null id."""
    groups = JaccardJoin(docs, width, threshold).groups()
    return drop_flagged_documents(
        docs,
        materialize_and_release_shuffle(
            groups.filter("doc_id != component_id").select(*ROW_KEY)
        ),
    )


def _build_shingle_sets(
    rows: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return TokenizedTexts(pc.ascii_lower(rows["text"])).shingle_sets(width)


def _fingerprint_shingle_sets(width: int, rows: pa.RecordBatch) -> dict:
    """Compute the size and digest of each row's shingle set. The digest is null for an empty set or a null id."""
    ngrams, offsets = _build_shingle_sets(rows, width)
    digests = [
        xxhash.xxh3_128_digest(ngrams[start:stop]) if stop > start else None
        for start, stop in pairwise(offsets)
    ]
    digests = pc.if_else(
        rows["doc_id"].is_valid(), pa.array(digests, pa.binary()), None
    )
    return {
        "doc_id": rows["doc_id"],
        "variant": rows["variant"],
        "size": np.diff(offsets),
        "digest": digests,
    }


def _select_probe_shingles(width: int, share: Fraction, rows: pa.RecordBatch) -> dict:
    """Select each row's n-grams whose hashes fall in the lowest fraction `share` of the hash range."""
    ngrams, offsets = _build_shingle_sets(rows, width)
    indices = np.flatnonzero(ngrams.view(np.uint64) <= int(share * (2**64 - 1)))
    return {
        "doc_id": rows["doc_id"],
        "grams": ragged.to_lists(ngrams[indices], np.searchsorted(indices, offsets)),
    }


def _build_matrix_rows(width: int, rows: pa.RecordBatch) -> dict:
    ngrams, offsets = _build_shingle_sets(rows, width)
    passthrough_columns = {name: rows[name] for name in ("set_id", "doc_id", "copies")}
    return passthrough_columns | {
        "size": np.diff(offsets),
        "grams": ragged.to_lists(ngrams, offsets),
    }


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlap of each distinct pair in a tile that meets `threshold`."""
    ngrams = tile["grams"].combine_chunks()
    sizes = tile["size"].to_numpy()
    left_indices, right_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    overlaps = count_overlaps(ngrams.take(left_indices), ngrams.take(right_indices))
    numerator, denominator = threshold.as_integer_ratio()
    is_similar = overlaps * (numerator + denominator) >= numerator * (
        sizes[left_indices, None] + sizes[right_indices]
    )
    on_diagonal = len(left_indices) + len(right_indices) > len(tile)
    left, right = np.nonzero(np.triu(is_similar, 1) if on_diagonal else is_similar)
    return left_indices[left], right_indices[right], overlaps[left, right]


def _build_tile_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched row with its component root and its count of similar documents, both local to the tile."""
    left, right, _ = _find_similar_pairs(tile, threshold)
    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(
        link_counts,
        np.concatenate([left, right]),
        copies[np.concatenate([right, left])],
    )
    parents = set_ids[find_connected_components(len(tile), left, right)]
    return pa.table({"node": set_ids, "parent": parents, "links": link_counts}).filter(
        link_counts > 0
    )


def _build_tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    left, right, overlaps = _find_similar_pairs(tile, threshold)
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "left_id": np.minimum(doc_ids[left], doc_ids[right]),
            "right_id": np.maximum(doc_ids[left], doc_ids[right]),
            "overlap": overlaps,
            "similarity": overlaps / (sizes[left] + sizes[right] - overlaps),
        }
    )
