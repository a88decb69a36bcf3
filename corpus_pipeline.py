"""Corpus preprocessing pipeline: quality filter, line dedup, near-duplicate removal, decontamination, BPE.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder with the auxiliary tables, and
processes the full output of the previous stage. All stages but the last preserve the input columns, regardless
of column names or nulls. Texts are never truncated, and empty input produces empty output. Exact duplicate
rows (including the id) are treated as one document and are kept or dropped together.

    spark-submit corpus_pipeline.py --data FOLDER --output NEW_FOLDER
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.bpe import BpeTokenizer
from tamiz.llm.decontamination import find_contamination
from tamiz.llm.documents import drop_flagged_documents
from tamiz.llm.jaccard import drop_near_duplicates
from tamiz.llm.line_dedup import drop_repeated_lines
from tamiz.llm.quality import fit_quality_model, text_statistics
from tamiz.llm.queries import BYTE_TOKENIZER, DECISION_THRESHOLD, get_tokenizer_path
from tamiz.runtime.scratch import discarding_steps, materialize_and_release_shuffle
from tamiz.runtime.session import build_session
from tamiz.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null or blank texts and documents rejected by a classifier trained on `labels`.

    The score threshold is inclusive. If there are no usable labels, all non-blank texts are kept.
    """
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    model = fit_quality_model(
        docs.select("doc_id", text_statistics("text").alias("statistics")), labels
    )
    # Recomputing the text statistics is cheaper than shuffling the texts to join them with their scores.
    return docs.filter(model.score_text("text") >= DECISION_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line in the document with the smallest id.

    Updates `n_chars` and drops documents that become blank as a result. Null texts become empty
    strings, and rows with a null id keep all their lines.
    """
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    deduped_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    ).select("others.*", "text")
    return deduped_df.withColumn("n_chars", F.char_length("text")).to(
        docs.schema.toNullable()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 over 5-word shingles).

    Rows with null or blank text or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item, even if the id is null. Null and empty texts are kept."""
    return drop_flagged_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and whether decoding reproduces its text (`lossless`).

    Null and empty texts produce no tokens.
    """
    round_trip = BpeTokenizer(spark, get_tokenizer_path(BYTE_TOKENIZER)).round_trip(
        "text"
    )
    return docs.select(
        "doc_id",
        F.array_size(round_trip.ids).cast("bigint").alias("n_tokens"),
        round_trip.ids.alias("ids"),
        (round_trip.decoded == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the output, and clean up intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with discarding_steps(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
