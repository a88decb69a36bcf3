"""Helpers for document tables: any DataFrame with an integer `doc_id` and a `text` column.

Operators that compare documents work on narrow intermediate tables and join their findings back to the
input once, at the end. Other input columns pass through unchanged regardless of name, except that a
column with the same name as an output column is overwritten.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# `variant` is a text hash that distinguishes rows with a duplicate or null id.
ROW_KEY = ("doc_id", "variant")
ASCII_WHITESPACE = " \t\n\v\f\r"
# Temporary column names, randomly suffixed to avoid collisions with input columns.
_FINDING, _VARIANT = (
    f"{name}_{uuid.uuid4().hex[:8]}" for name in ("finding", "variant")
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce `text` to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` columns and the sanitized, non-null `text`."""
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("variant"),
        sanitize_text().alias("text"),
    )


def annotate_documents(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `findings` to `docs` and add the columns that `build_columns` derives from each finding.

    `findings` must be unique on `ROW_KEY`. `build_columns` receives a struct, which is null for unmatched rows.
    """
    joined = _join_findings(docs, findings, "left")
    return joined.withColumns(dict(build_columns(F.col(_FINDING)))).drop(_FINDING)


def drop_flagged_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `ROW_KEY` appears in `findings`."""
    return _join_findings(docs, findings.select(*ROW_KEY), "anti")


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on `ROW_KEY`, hashing `text` before the shuffle so Spark can prune it if the caller doesn't select it."""
    finding = F.col(_FINDING)
    join_condition = F.col("doc_id").eqNullSafe(finding.doc_id) & (
        F.col(_VARIANT) == finding.variant
    )
    # Force a sort-merge join: findings compress so well that Spark would broadcast far more than its threshold intends.
    finding_structs = findings.select(F.struct("*").alias(_FINDING)).hint("merge")
    return (
        docs.withColumn(_VARIANT, F.xxhash64("text"))
        .join(finding_structs, join_condition, how)
        .drop(_VARIANT)
    )


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return the mean `label` per `doc_id`, ignoring rows with a null id or label."""
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("double")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the smallest hash of `key`: a uniform sample, independent of partitioning."""
    n_rows = df.count()
    if n_rows <= limit:
        return df
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    # Prefilter so that each task doesn't contribute its own `limit` rows to the top-k.
    return (
        df.filter(normalized_hash * n_rows <= 1.2 * limit + 100)
        .orderBy(normalized_hash, key)
        .limit(limit)
    )
