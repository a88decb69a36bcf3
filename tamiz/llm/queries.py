"""Queries that run each operator on the tables in a data directory and return one compact row per document."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm.bpe import BpeTokenizer
from tamiz.llm.decontamination import flag_contaminated
from tamiz.llm.jaccard import JaccardJoin
from tamiz.llm.language import fit_text_model, identify_languages
from tamiz.llm.line_dedup import drop_repeated_lines
from tamiz.llm.neighbours import PostingIndex
from tamiz.llm.quality import fit_quality_model, text_statistics
from tamiz.llm.span_dedup import drop_repeated_spans
from tamiz.llm.token_files import TokenFiles
from tamiz.llm.toxicity import fit_toxicity_model
from tamiz.runtime.scratch import materialize, new_folder
from tamiz.sources.tables import read_table

# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.3
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `name` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given holdout fold; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _prediction_columns(held_out: Column, score: Column) -> list[Column]:
    predicted = (score >= DECISION_THRESHOLD).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing `benchmark` items, reporting which items and whether names or numbers were changed."""
    return flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on 80% of the labels and marking the test split as `held_out`."""
    held_out = _is_in_fold(0, 5)
    stats_df = materialize(
        _read_texts(spark, data_dir).select(
            "doc_id", text_statistics("text").alias("statistics")
        )
    )
    model = fit_quality_model(
        stats_df, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return stats_df.select(*_prediction_columns(held_out, model.score("statistics")))


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and CRC-32."""
    files = TokenFiles(spark, output_dir or new_folder(spark, "tokens"))
    files.write(
        _read_texts(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


REPEATED_LINES_SQL = r"""
WITH texts AS (SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
               FROM documents),
lines AS (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts),
keyed AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
judged AS (SELECT *, coalesce(length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key), false) AS dropped
           FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also occur under a lower `doc_id`; return line counts and the remaining text's SHA-256."""
    deduped_df = drop_repeated_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the `lang` column of all documents."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 hashes of its token ids and decoded text."""
    round_trip = BpeTokenizer(
        spark, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).round_trip("text")
    return _read_texts(spark, data_dir).select(
        "doc_id",
        F.array_size(round_trip.ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(round_trip.ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(round_trip.decoded, 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document with its sentence counts and removed byte ranges."""
    return drop_repeated_spans(_read_texts(spark, data_dir))


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
          FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
cells AS (SELECT DISTINCT doc_id,
                 concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS gram
          FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(gram) AS n FROM texts LEFT JOIN cells USING (doc_id) GROUP BY doc_id),
common AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM cells a JOIN cells b USING (gram)
           WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
          WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component (Jaccard >= 0.85 on 4-word shingles)."""
    components_df = JaccardJoin(
        _read_texts(spark, data_dir), width=4, threshold=0.85
    ).groups()
    return components_df.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and abusive terms, training on the 75% of labels not `held_out`."""
    held_out = _is_in_fold(2, 4)
    docs_df = _read_texts(spark, data_dir)
    toxicity = fit_toxicity_model(
        docs_df, _read_training_labels(spark, data_dir, "toxic", held_out)
    ).assess("text")
    return docs_df.select(
        *_prediction_columns(held_out, toxicity.score),
        F.sort_array(toxicity.terms).alias("terms")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return PostingIndex(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % 100 == 0)
    )
