"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.runtime.scratch import materialize
from tests.building import make_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el ist or um".split()
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "variant",
    "hash",
    "count",
    "batch",
    "line_no",
    "first",
    "size",
    "tokens",
    "label",
    "odd.name",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    """Generate sentences of 4 to 14 words, separated by spaces and occasional newlines."""
    sentences = [
        " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null ids and texts, blank texts, a duplicate row, a reused id and a very long text."""
    rng = random.Random(1)
    base_text = generate_text(rng, 12)
    other_text = generate_text(rng, 12)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, base_text),
        (4, base_text),
        (5, base_text),
        (5, other_text),
        (-6, other_text),
        (None, base_text),
        (None, None),
        (2**62, f"{generate_text(rng, 15_000)}\n{base_text}"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-file DataFrame of `doc_id` and `text`, plus `CONFLICTING_COLUMNS`, each set to its own name."""
    docs = make_df(spark, "doc_id bigint, text string", rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
    return materialize(docs.repartition(3))


def assert_other_columns_are_untouched(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{folder}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values(), strict=True))


def get_held_out_ids(folder: str, fold: int, num_folds: int) -> set[int]:
    doc_ids = read_sample_rows(folder, "documents", "doc_id")
    return {
        doc_id
        for (doc_id,) in doc_ids
        if zlib.crc32(str(doc_id).encode()) % num_folds == fold
    }


def copy_with_flipped_held_out_labels(
    source_dir: str, target_dir: str, held_out_ids: set[int]
) -> str:
    """Copy documents (id and text only) and labels to `target_dir`, flipping the labels of `held_out_ids`."""
    Path(target_dir).mkdir()
    texts = pq.read_table(f"{source_dir}/documents.parquet", columns=["doc_id", "text"])
    labels = [
        {
            "doc_id": doc_id,
            "quality": quality ^ (doc_id in held_out_ids),
            "toxic": toxic ^ (doc_id in held_out_ids),
        }
        for doc_id, quality, toxic in read_sample_rows(
            source_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    pq.write_table(texts, f"{target_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), f"{target_dir}/labels.parquet")
    return target_dir
