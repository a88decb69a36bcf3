"""Anomaly detection for values that pass the row rules, based on per-column profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.text import is_full_match
from tamiz.functions.type_maps import is_number_type, is_time_type
from tamiz.operators.cells import COLUMN_KEY, explode_non_null_cells
from tamiz.operators.joins import lookup_join
from tamiz.operators.row_rules import select_clean_rows
from tamiz.operators.schema_rules import (
    classify_rows,
    get_audited_columns,
    build_rules_for_all_tables,
)
from tamiz.runtime.scratch import materialize
from tamiz.sources.schema import SourceSchema

# Minimum number of values for a reliable column profile.
MIN_VALUES = 5
# Outlier fences: an interquartile range (IQR) multiplier for numbers, and years added to the IQR for dates.
FENCE_SPREADS, FENCE_YEARS = 1000, 80
# Maximum fraction of a column's values for a format, and for a negative sign, to count as rare.
RARE_SHARE, RARE_SIGN_SHARE = 0.1, 0.02
# Placeholder thresholds: minimum occurrences, fraction of all duplicates, and number of other distinct values.
MIN_REPEATS = 5
MIN_SHARE_OF_REPEATS = 0.9
MIN_OTHER_VALUES = 20
# A value is flagged everywhere if it is anomalous in at least this many columns, and in this fraction
# of the columns that contain it and have enough data.
MIN_COLUMNS, MIN_SHARE_OF_COLUMNS = 3, 0.25

_NUMBER, _TIME, _TEXT = range(3)
_DATE_PATTERN = r"\A(-?[0-9]{4})-[0-9]{2}-[0-9]{2}(?: |\z)"


def find_anomalous_cells(schema: SourceSchema, catalog_entries: DataFrame) -> DataFrame:
    """Return the anomalous cells in rows that pass the four rules, with their cleaned `valor` and a `motivo`.

    VALOR_EXTREMO is a number or year far outside the column's typical range, such as 999999999.
    SIGNO_RARO is the only negative value among many numbers, such as -1. FORMATO_RARO deviates from
    the column's dominant format. VALOR_REPETIDO is a likely placeholder, duplicated in an otherwise
    unique column. CENTINELA is a value flagged as an outlier or rare format in many other columns,
    found in a column too small or too dispersed to detect it. `puntaje` increases with the value's
    rarity in its column and its distance from the typical range.

    All tables are covered; `catalog_entries` only adds mandatory columns. Each distinct value
    of a column is evaluated once.
    """
    valid_rows = materialize(
        select_clean_rows(
            classify_rows(
                schema.rows, build_rules_for_all_tables(schema, catalog_entries)
            )
        )
    )
    # Audited rows contain only the audited columns, so cell positions are relative to those columns.
    cells = explode_non_null_cells(valid_rows).withColumnRenamed("column_id", "place")
    data_type = F.col("data_type")
    position = F.row_number().over(Window.partitionBy("tabla").orderBy("column_id"))
    type_family = (
        F.when(is_number_type(data_type), _NUMBER)
        .when(is_time_type(data_type), _TIME)
        .otherwise(_TEXT)
    )
    columns = get_audited_columns(schema).select(
        *COLUMN_KEY, position.alias("place"), type_family.alias("kind")
    )

    value_counts = materialize(cells.groupBy("tabla", "place", "value").count())
    values = materialize(
        _with_value_features(lookup_join(value_counts, columns, ["tabla", "place"]))
    )
    scored_values = materialize(
        lookup_join(values, _profile_columns(values), COLUMN_KEY).select(
            *COLUMN_KEY,
            "place",
            "kind",
            "value",
            (F.col("total") >= MIN_VALUES).alias("can_judge"),
            F.when(F.col("can_judge"), _classify_anomaly()).alias("motivo"),
            _anomaly_score().alias("puntaje"),
        )
    )
    anomalies = (
        lookup_join(
            scored_values, _detect_sentinels(scored_values), ["kind", "value"], "left"
        )
        .select(
            *COLUMN_KEY,
            "place",
            "value",
            F.coalesce("motivo", "elsewhere").alias("motivo"),
            "puntaje",
        )
        .filter(F.col("motivo").isNotNull())
    )
    flagged_cells = lookup_join(cells, anomalies, ["tabla", "place", "value"])
    return flagged_cells.select(
        "row_id", *COLUMN_KEY, F.col("value").alias("valor"), "motivo", "puntaje"
    )


def _with_value_features(values: DataFrame) -> DataFrame:
    """Add `magnitude` (a number's value or a date's year, even if implausible) and a `format` hash.

    The format masks each sequence of words as A and each sequence of digits as 9, so `12-30 Sur` becomes
    `9-9 A`. All values with a magnitude share one format. Dates are also recognized in text columns.
    """
    text = F.col("value")
    number = F.when(
        is_full_match(text, r"-?[0-9.]{1,150}(?:[eE][-+]?[0-9]{1,2})?"), text
    )
    magnitude = F.when(F.col("kind") == _NUMBER, number).otherwise(
        F.regexp_extract(text, _DATE_PATTERN, 1)
    )
    pattern = F.regexp_replace(
        F.regexp_replace(text, r"\p{L}[\p{L}\p{M}0-9 ._]*", "A"), "[0-9]+", "9"
    )
    with_magnitude = values.withColumn("magnitude", magnitude.try_cast("double"))
    return with_magnitude.withColumn(
        "format", F.xxhash64(F.when(F.col("magnitude").isNull(), pattern))
    )


def _profile_columns(values: DataFrame) -> DataFrame:
    """Compute each column's counts, the quartiles of its distinct values and its most common format."""
    frequency = F.col("count")
    profile = values.groupBy(*COLUMN_KEY).agg(
        F.sum(frequency).alias("total"),
        F.count("*").alias("distinct"),
        F.sum(F.when(F.col("magnitude") < 0, frequency)).alias("negative"),
    )
    quartiles = (
        values.filter(F.col("magnitude").isNotNull())
        .groupBy(*COLUMN_KEY)
        .agg(F.percentile_approx("magnitude", [0.25, 0.75], 1000).alias("quartiles"))
    )
    dominant_formats = (
        values.groupBy(*COLUMN_KEY, "format")
        .agg(F.sum(frequency).alias("count"))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max_by("format", F.struct(frequency, "format")).alias("usual_format"),
            F.max(frequency).alias("usual"),
        )
    )
    return profile.join(dominant_formats, COLUMN_KEY).join(
        quartiles, COLUMN_KEY, "left"
    )


def _detect_sentinels(scored_values: DataFrame) -> DataFrame:
    """Return the values flagged as outliers or rare formats in enough columns of the same type family."""
    flagged_count = F.count_if(F.col("motivo").isin("VALOR_EXTREMO", "FORMATO_RARO"))
    is_sentinel = (flagged_count >= MIN_COLUMNS) & (
        flagged_count >= MIN_SHARE_OF_COLUMNS * F.count_if("can_judge")
    )
    return (
        scored_values.groupBy("kind", "value")
        .agg(F.when(is_sentinel, "CENTINELA").alias("elsewhere"))
        .dropna()
    )


def _anomaly_score() -> Column:
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    magnitude = F.col("magnitude")
    iqr_distance = F.greatest(
        (q1 - magnitude) / (q3 - q1 + 1), (magnitude - q3) / (q3 - q1 + 1), F.lit(0)
    )
    return F.log1p(F.col("total") / F.col("count")) + F.log1p(iqr_distance)


def _classify_anomaly() -> Column:
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    magnitude = F.col("magnitude")
    margin = F.when(F.col("kind") == _NUMBER, FENCE_SPREADS * (q3 - q1 + 1)).otherwise(
        q3 - q1 + FENCE_YEARS
    )
    frequency = F.col("count")
    total = F.col("total")
    distinct = F.col("distinct")
    max_rare_count = F.greatest(RARE_SHARE * total, F.lit(1))
    is_placeholder = (
        (frequency >= MIN_REPEATS)
        & (distinct > MIN_OTHER_VALUES)
        & (frequency - 1 >= MIN_SHARE_OF_REPEATS * (total - distinct))
    )
    return (
        F.when(~magnitude.between(q1 - margin, q3 + margin), "VALOR_EXTREMO")
        .when(
            (magnitude < 0)
            & (frequency == F.col("negative"))
            & (frequency <= RARE_SIGN_SHARE * total),
            "SIGNO_RARO",
        )
        .when(
            (F.col("format") != F.col("usual_format"))
            & (total - F.col("usual") <= max_rare_count),
            "FORMATO_RARO",
        )
        .when(is_placeholder, "VALOR_REPETIDO")
    )
