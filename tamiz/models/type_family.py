"""Type family inference from column values alone, to detect mismatches with the declared type."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import is_full_match
from tamiz.functions.type_maps import is_binary_type, is_number_type, is_time_type
from tamiz.models.sensitivity import HELD_OUT, TRAINING
from tamiz.operators.cells import COLUMN_KEY, explode_non_null_cells
from tamiz.runtime.scratch import materialize_counting
from tamiz.sources.schema import SourceSchema

FAMILIES = ["TEXTO", "NUMERO", "FECHA", "BINARIO"]
HOLD_OUT_EVERY = 4
MIN_VALUES = 5
# Each value is assigned the first pattern it matches. The model learns how patterns map to type families.
VALUE_PATTERNS = {
    "short integer": r"-?(?:0|[1-9][0-9]{0,6})",
    "long digits": r"[0-9]+",
    "decimal": r"-?[0-9]*\.[0-9]+(?:[eE][-+]?[0-9]+)?",
    "day and time": r"-?[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9:]{8}.*",
    "day": r"[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]{1,4}",
    "hexadecimal": r"[0-9A-F]{6,}|[0-9a-f]{6,}",
}


def _get_declared_family(data_type: Column) -> Column:
    return (
        F.when(is_number_type(data_type), "NUMERO")
        .when(is_time_type(data_type), "FECHA")
        .when(is_binary_type(data_type), "BINARIO")
        .otherwise("TEXTO")
    )


def _extract_value_features(rows: DataFrame) -> DataFrame:
    """Compute, per column, the fraction of values that match each pattern, match none, or have an even byte length.

    Columns with fewer than `MIN_VALUES` non-null values are excluded.
    """
    value = F.col("value")
    pattern_name = F.coalesce(
        *[
            F.when(is_full_match(value, pattern), name)
            for name, pattern in VALUE_PATTERNS.items()
        ]
    )
    indicators = [
        *[F.col("form").eqNullSafe(name) for name in (*VALUE_PATTERNS, None)],
        F.octet_length(value) % 2 == 0,
    ]
    fractions = F.array(
        *[F.count_if(indicator) / F.count("*") for indicator in indicators]
    )
    return (
        explode_non_null_cells(rows)
        .withColumn("form", pattern_name)
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("values"), fractions.alias("shares"))
        .filter(F.col("values") >= MIN_VALUES)
    )


def predict_type_families(schema: SourceSchema) -> DataFrame:
    """Return each column's declared type family and the one predicted from its values by logistic regression.

    Every fourth column of a table is held out for evaluation (see `conjunto`).
    """
    declared_family = F.col("familia_declarada")
    is_training = F.col("conjunto") == TRAINING
    column_features = _extract_value_features(schema.rows).join(
        schema.columns, COLUMN_KEY
    )
    examples, label_counts = materialize_counting(
        column_features.select(
            *COLUMN_KEY,
            _get_declared_family(F.col("data_type")).alias("familia_declarada"),
            F.when(F.col("column_id") % HOLD_OUT_EVERY == 0, HELD_OUT)
            .otherwise(TRAINING)
            .alias("conjunto"),
            "shares",
        ),
        **{family: is_training & (declared_family == family) for family in FAMILIES},
    )
    training_families = [family for family in FAMILIES if label_counts[family]]
    if len(training_families) > 1:
        examples = examples.withColumn("features", array_to_vector(F.col("shares")))
        training_df = examples.filter(is_training).withColumn(
            "label", F.array_position(F.lit(training_families), declared_family) - 1
        )
        estimator = LogisticRegression(family="multinomial", regParam=0.001, maxIter=15)
        examples = estimator.fit(training_df).transform(examples)
        predicted_family = F.lit(training_families)[F.col("prediction").cast("int")]
        confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
    else:
        predicted_family = F.lit((training_families or FAMILIES)[0])
        confidence = F.lit(1 / len(FAMILIES))
    return examples.select(
        *COLUMN_KEY,
        declared_family,
        "conjunto",
        predicted_family.alias("familia_predicha"),
        confidence.alias("confianza"),
    )
