"""Store a corpus as a single compressed stream of token ids, in ascending `doc_id` order.

A token directory contains three Parquet datasets, written in this order:

- `chunks`: one file per shard (a range of documents) and one row per chunk (consecutive whole documents).
  Each row holds document ids, lengths and `blocks` of compressed `planes`. Parquet is only a container,
  used so that Spark handles the file commit on any storage system, even when task attempts fail.
- `shards`: the start offset of each shard in the stream.
- `index`: the file, stream offset, document range and size of each chunk.

Texts are shuffled once for range partitioning. Token ids are never shuffled on write or read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tamiz.llm import planes, ragged
from tamiz.llm.documents import ROW_KEY, select_keyed_texts
from tamiz.llm.library_encoder import LibraryEncoder
from tamiz.llm.tasks import (
    configure_arrow_batch_size,
    cache_per_worker,
    release_memory,
    iter_text_batches,
)
from tamiz.runtime.filesystem import escape_glob
from tamiz.runtime.session import shuffle_partitions

_CHUNK_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, n_bytes bigint, "
    "doc_ids array<bigint>, lengths array<int>, blocks array<array<binary>>"
)
# Keep row groups small: readers load a whole row group into memory and skip the ones they do not need.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


@dataclass(frozen=True)
class TokenLayout:
    """Token packing options. `unit` is byte or bit, `level` is the zstd level; chunks end on document boundaries."""

    unit: str = "byte"
    block_tokens: int = 2**17
    chunk_tokens: int = 2**20
    level: int = 3

    def __post_init__(self):
        if (
            self.unit not in planes.PLANE_COUNTS
            or self.block_tokens % 8
            or min(self.block_tokens, self.chunk_tokens) < 1
        ):
            raise ValueError(
                "The unit must be byte or bit, sizes positive, and a block a multiple of 8 ids."
            )


class TokenFiles:
    """Reader and writer for the token directory at `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str | Path,
        eos_token_id: int,
        layout: TokenLayout = TokenLayout(),
    ) -> None:
        """Encode each row's full text with the tokenizers library, append `eos_token_id`, and write a new directory.

        Null or empty text produces only the EOS token. Rows with a null id sort first, and rows with the
        same id are ordered by text hash. The number of shards equals the number of shuffle partitions.
        A very long text produces an oversized chunk, other columns are ignored, and empty input
        produces an empty stream.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        get_encoder = cache_per_worker(
            self.spark, partial(LibraryEncoder, tokenizer_json)
        )
        schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

        def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, offset = TaskContext.get().partitionId(), 0
            for documents in _chunk_batches(
                _encode_batches(batches, get_encoder(), eos_token_id),
                layout.chunk_tokens,
            ):
                chunk = _pack_chunk(documents, layout)
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "offset": offset, **chunk}], schema
                )
                offset += chunk["n_tokens"]
            release_memory()

        configure_arrow_batch_size(self.spark)
        # Salt the range key with the input partition id to spread heavily duplicated rows across partitions.
        sorted_df = (
            select_keyed_texts(docs_df)
            .withColumn("split", F.spark_partition_id())
            .repartitionByRange(shuffle_partitions(self.spark), *ROW_KEY, "split")
            .sortWithinPartitions(*ROW_KEY)
        )
        sorted_df.mapInArrow(pack_shard, _CHUNK_SCHEMA).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(f"{self.folder}/chunks")
        self._write_index()

    def index(self) -> DataFrame:
        """Return each chunk's `file`, `shard`, shard `offset`, stream `start`, sizes and first and last document id."""
        return self.spark.read.parquet(escape_glob(f"{self.folder}/index"))

    def documents(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32).

        If a token range is given, only documents that overlap it are returned, and the index is used
        to skip the other chunks.
        """
        chunks_df = self._placed_chunks()
        overlaps_range = F.col("start") + F.col("n_tokens") > start
        if stop is not None:
            overlaps_range &= F.col("start") < stop
        if start or stop is not None:
            first_shard, last_shard = (
                self.index()
                .where(overlaps_range)
                .agg(F.min("shard"), F.max("shard"))
                .first()
            )
            chunks_df = chunks_df.where(
                F.col("shard").between(first_shard, last_shard) & overlaps_range
            )
        packed_df = chunks_df.select("start", "doc_ids", "lengths", "blocks")
        return packed_df.mapInArrow(
            _unpack_chunks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        ).where(overlaps_range)

    def _chunks(self) -> DataFrame:
        chunks_df = self.spark.read.schema(_CHUNK_SCHEMA).parquet(
            escape_glob(f"{self.folder}/chunks")
        )
        return chunks_df.withColumn("file", F.col("_metadata.file_name"))

    def _placed_chunks(self) -> DataFrame:
        """Return the chunks with their stream offset `start`. The broadcast holds only two numbers per write task."""
        shards_df = self.spark.read.schema("shard int, shard_start bigint").parquet(
            escape_glob(f"{self.folder}/shards")
        )
        start = F.col("shard_start") + F.col("offset")
        return (
            self._chunks()
            .join(F.broadcast(shards_df), "shard")
            .withColumn("start", start)
        )

    def _write_index(self) -> None:
        shard_sizes_df = (
            self._chunks().groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
            f"{self.folder}/shards"
        )
        self._placed_chunks().select(
            "file",
            "shard",
            "offset",
            "start",
            "n_tokens",
            "n_bytes",
            F.array_size("doc_ids").alias("n_documents"),
            F.array_min("doc_ids").alias("first_doc_id"),
            F.array_max("doc_ids").alias("last_doc_id"),
        ).write.parquet(f"{self.folder}/index")


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: LibraryEncoder, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_batches(batch["text"]):
            ids, bounds = ragged.from_lists(encoder.encode(batch["text"][row_slice]))
            ids_with_eos = np.insert(ids.view(np.uint32), bounds[1:], eos_token_id)
            id_lists = ragged.to_lists(ids_with_eos, bounds + np.arange(len(bounds)))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": id_lists}
            )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into chunks, emitting each chunk as soon as it reaches `chunk_tokens` tokens."""
    buffer, tokens_needed = [], chunk_tokens
    for documents in batches:
        while documents.num_rows:
            cumulative_tokens = np.cumsum(documents["ids"].value_lengths().to_numpy())
            n_docs = min(
                int(np.searchsorted(cumulative_tokens, tokens_needed)) + 1,
                len(cumulative_tokens),
            )
            buffer.append(documents[:n_docs])
            documents = documents[n_docs:]
            tokens_needed = tokens_needed - cumulative_tokens[n_docs - 1]
            if tokens_needed <= 0:
                yield pa.concat_batches(buffer)
                buffer, tokens_needed = [], chunk_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_chunk(documents: pa.RecordBatch, layout: TokenLayout) -> dict:
    ids, bounds = ragged.from_lists(documents["ids"])
    blocks = planes.pack(ids, layout.block_tokens, layout.unit, layout.level)
    return {
        "n_tokens": len(ids),
        "n_bytes": sum(len(plane) for block in blocks for plane in block),
        "doc_ids": documents["doc_id"].to_pylist(),
        "lengths": np.diff(bounds).tolist(),
        "blocks": blocks,
    }


def _unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            chunk = row.as_py()
            bounds = ragged.lengths_to_bounds(chunk["lengths"])
            ids = planes.unpack(chunk["blocks"], bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": chunk["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.array(
                        [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(ids, bounds[1:-1])
                        ],
                        pa.binary(),
                    ),
                }
            )
