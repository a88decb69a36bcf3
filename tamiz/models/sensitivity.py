"""Classifier for tables that contain personal data, trained on manually labeled tables."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.literals import array_literal
from tamiz.runtime.scratch import materialize_counting

TRAINING = "ENTRENAMIENTO"
HELD_OUT = "PRUEBA"
UNLABELLED = "SIN_ETIQUETA"
HOLD_OUT_EVERY = 5
# Feature hashing keeps the model size fixed regardless of how many distinct names a schema has.
NUM_FEATURES = 2**14


def _tokenize_name(prefix: str, name: Column) -> Column:
    words = F.regexp_extract_all(F.upper(name), F.lit(r"\p{L}+"), 0)
    return F.transform(words, lambda word: F.concat(F.lit(prefix), word))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability for the sparse binary `features` column.

    Avoids `transform`, which would serialize the training summary along with its session. Spark 4.1
    cannot serialize a session once any query has been observed.
    """
    weights = array_literal(model.coefficients.toArray().tolist(), "double")
    active_indices = F.unwrap_udt("features")["indices"]
    return 1 / (
        1
        + F.exp(
            -F.aggregate(
                active_indices,
                F.lit(model.intercept),
                lambda acc, index: acc + weights[index],
            )
        )
    )


def score_sensitivity(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Predict the probability (`probabilidad`) that each catalog table is sensitive, using logistic regression.

    Features are the tokens in the table and column names, plus the column types.
    Every fifth labeled entry is held out for evaluation (see `conjunto`).
    """
    column_terms = F.array_append(
        _tokenize_name("column:", F.col("columna")),
        F.concat(F.lit("type:"), "data_type"),
    )
    terms_by_table = columns.groupBy("tabla").agg(
        F.flatten(F.collect_list(column_terms)).alias("terms")
    )
    split = (
        F.when(F.col("sensible").isNull(), UNLABELLED)
        .when(F.col("entry_id") % HOLD_OUT_EVERY == 0, HELD_OUT)
        .otherwise(TRAINING)
    )
    examples = catalog.join(terms_by_table, "tabla", "left").select(
        "tabla",
        split.alias("conjunto"),
        F.when(split == TRAINING, F.col("sensible").cast("double")).alias("label"),
        F.concat(
            _tokenize_name("table:", F.col("tabla")), F.coalesce("terms", F.array())
        ).alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    label = F.col("label")
    examples, label_counts = materialize_counting(
        hashing_tf.transform(examples).drop("terms"), yes=label == 1, no=label == 0
    )

    if all(label_counts.values()):
        # Use a fixed prior on the weights, so regularization weakens as the training set grows.
        estimator = LogisticRegression(
            regParam=5 / sum(label_counts.values()), standardization=False, maxIter=20
        )
        probability = _predict_probability(
            estimator.fit(examples.filter(label.isNotNull()))
        )
    else:
        probability = F.lit(
            (label_counts["yes"] + 1) / (sum(label_counts.values()) + 2)
        )
    # Round for reproducibility: the last digits depend on task completion order.
    probability = F.round(probability, 6)
    return examples.select(
        "tabla",
        "conjunto",
        probability.alias("probabilidad"),
        (probability >= 0.5).alias("prediccion"),
    )
