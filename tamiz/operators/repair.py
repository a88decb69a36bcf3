"""Spelling suggestions for corrupted text whose accented letters were replaced by question marks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.figures import or_zero
from tamiz.functions.text import CORRUPTION_MARK, is_corrupt
from tamiz.operators.joins import lookup_join
from tamiz.runtime.scratch import materialize


def _mask_accents() -> Column:
    """Replace non-ASCII characters with question marks, giving corrupted and intact forms the same blocking key."""
    return F.regexp_replace("valor", r"[^\x00-\x7F]", CORRUPTION_MARK).alias("skeleton")


def _apply_corruption_mask(text_column: str, mask_column: str) -> Column:
    """Return `text_column` with a question mark at each position where `mask_column` has one."""
    characters = F.zip_with(
        F.split(text_column, ""),
        F.split(mask_column, ""),
        lambda char, mask_char: F.when(
            mask_char == CORRUPTION_MARK, mask_char
        ).otherwise(char),
    )
    return F.array_join(characters, "")


def propose_spellings(df: DataFrame) -> DataFrame:
    """Suggest the most frequent matching intact value for each corrupted value in each (string) column.

    To avoid pairwise comparison, the corruption masks observed for a blocking key are applied to
    each intact value with that key, and the results are equi-joined to the corrupted values.
    """
    value = F.col("valor")
    value_counts = materialize(
        df.unpivot([], None, "columna", "valor")
        .filter(value.rlike(r"[?[^\x00-\x7F]]"))
        .groupBy("columna", "valor")
        .agg(F.count("*").alias("filas"))
    )
    corrupted = value_counts.filter(is_corrupt(value))
    intact = value_counts.filter(~value.rlike(r"[?\x{FFFD}]")).select(
        "*", _mask_accents()
    )
    masks = corrupted.select(
        "columna", _mask_accents(), F.regexp_replace(value, "[^?]", ".").alias("mask")
    ).distinct()
    proposals = (
        lookup_join(intact, masks, ["columna", "skeleton"])
        .select(
            "columna",
            _apply_corruption_mask("valor", "mask").alias("valor"),
            value.alias("intact"),
            "filas",
        )
        .groupBy("columna", "valor")
        .agg(
            F.count("*").alias("candidatos"),
            F.min_by("intact", F.struct(-F.col("filas"), "intact")).alias("propuesta"),
        )
    )
    return corrupted.join(proposals, ["columna", "valor"], "left").withColumn(
        "candidatos", or_zero("candidatos")
    )
