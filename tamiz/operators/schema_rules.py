"""The four row validation rules, applied to all tables of a schema in a single query plan.

Each table's rules are stored as one row that lists the cells to check. That row is joined to the
raw rows and evaluated with higher-order array functions, so no row has to be exploded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.names import (
    HEAVY_COLUMN_KEYWORDS,
    find_first_keyword,
    is_email_name,
    is_heavy_name,
)
from tamiz.functions.text import is_corrupt, is_email, strip_illegal
from tamiz.functions.type_maps import is_binary_type
from tamiz.operators.cells import (
    COLUMN_KEY,
    cell_at,
    collect_in_column_order,
    count_rows_per_table,
)
from tamiz.operators.constraints import get_audited_key_columns, get_primary_keys
from tamiz.operators.joins import LookupTable, lookup_and_flag_duplicates, lookup_join
from tamiz.operators.row_rules import REASON_COLUMN, REASON_TERMINATOR, Rule
from tamiz.sources.schema import SourceSchema

_MAX_PREFILTERED_TABLES = 10_000


def get_audited_columns(schema: SourceSchema) -> DataFrame:
    """Return the data dictionary rows for the columns included in the row audit."""
    return schema.columns.filter(~is_heavy_name(F.col("columna")))


def _build_layouts(schema: SourceSchema) -> DataFrame:
    """Return each table's audited columns (`kept`) and the email columns among them (`emails`).

    `source` identifies the cell to read. It is null for binary columns, so they read as null in every row.
    """
    source = F.when(~is_binary_type(F.col("data_type")), F.col("column_id")).alias(
        "source"
    )
    layouts = (
        get_audited_columns(schema)
        .groupBy("tabla")
        .agg(collect_in_column_order("columna", source).alias("kept"))
    )
    return layouts.withColumn(
        "emails", F.filter("kept", lambda field: is_email_name(field.columna))
    )


def build_schema_rules(schema: SourceSchema, catalog: DataFrame) -> DataFrame:
    """Build one row of `kept`, `emails`, `mandatory` and `key` per catalogued table that has audited columns.

    If a table is listed more than once, only its first entry is used, so no row is audited twice.
    """

    def find_audited_column(name: Column) -> Column:
        return F.get(F.filter("kept", lambda field: field.columna == name), 0)

    entries = catalog.groupBy("tabla").agg(
        F.min_by("not_null", "entry_id").alias("not_null")
    )
    mandatory = F.array_compact(
        F.transform(F.coalesce("not_null", F.array()), find_audited_column)
    )
    return (
        _build_layouts(schema)
        .join(entries, "tabla")
        .join(get_audited_key_columns(schema), "tabla", "left")
        .select(
            "tabla",
            "kept",
            "emails",
            mandatory.alias("mandatory"),
            find_audited_column(F.col("pk")).alias("key"),
        )
    )


def build_rules_for_all_tables(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Build rules for all tables, catalogued or not; a column is mandatory if any of the `entries` requires it."""
    mandatory = entries.groupBy("tabla").agg(
        F.array_distinct(F.flatten(F.collect_set("not_null"))).alias("not_null")
    )
    tables = schema.columns.select("tabla").distinct().join(mandatory, "tabla", "left")
    return build_schema_rules(schema, tables.withColumn("entry_id", F.lit(0)))


def _failing_columns(
    array_column: str, is_invalid: Callable[[Column], Column]
) -> Column:
    """Return the names of the columns listed in `array_column` whose raw cell matches `is_invalid`."""
    return F.filter(array_column, lambda field: is_invalid(cell_at(field.source)))[
        "columna"
    ]


def _corrupt_columns() -> Column:
    return _failing_columns("kept", is_corrupt)


def _invalid_email_columns() -> Column:
    return _failing_columns("emails", lambda cell: ~is_email(strip_illegal(cell)))


def _single_row_failures() -> dict[Rule, Column]:
    """Map each rule that can be evaluated on a single row to the columns that violate it.

    Cleaning never adds or removes nulls or question marks, so only email addresses are cleaned first.
    """
    return {
        Rule.NULO_EN_CAMPO_OBLIGATORIO: _failing_columns("mandatory", F.isnull),
        Rule.CARACTER_CORRUPTO: _corrupt_columns(),
        Rule.FORMATO_EMAIL_INVALIDO: _invalid_email_columns(),
    }


def _key_value() -> Column:
    return strip_illegal(cell_at(F.col("key.source")))


def _format_reason(rule: Rule, name: Column) -> Column:
    return F.concat(F.lit(rule.value), name, F.lit(REASON_TERMINATOR))


def _format_reasons(rule: Rule, names: Column) -> Column:
    return F.transform(names, lambda name: _format_reason(rule, name))


def classify_rows(
    rows: DataFrame,
    rules: DataFrame,
    with_cells: bool = True,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return `row_id`, `tabla`, the audited columns' cleaned `cells`, and `rejection_reason` (empty if valid).

    Pass `counts` (`filas` per `tabla`) to avoid recounting the rows when detecting skewed tables.
    """
    # Aliasing this as `cells` would shadow the raw cells that the other rule expressions read.
    cleaned = F.transform(
        "kept", lambda field: strip_illegal(cell_at(field.source))
    ).alias("cleaned")
    columns = [
        "row_id",
        *([cleaned] if with_cells else []),
        F.col("key.columna").alias("key_name"),
        F.concat(
            *[
                _format_reasons(rule, names)
                for rule, names in _single_row_failures().items()
            ]
        ).alias("reasons"),
    ]
    key = F.when(F.col("key").isNotNull(), F.struct(_key_value()))
    key_counts = (
        None
        if counts is None
        else counts.groupBy("tabla").agg(F.max("filas").alias("count"))
    )
    duplicate_reason = F.when(
        F.col("repeated"), _format_reason(Rule.DUPLICADO_EN_PK, F.col("key_name"))
    )
    flagged = lookup_and_flag_duplicates(rows, rules, "tabla", columns, key, key_counts)
    cells = [F.col("cleaned").alias("cells")] if with_cells else []
    return flagged.select(
        "row_id",
        "tabla",
        *cells,
        F.concat_ws("", duplicate_reason, "reasons").alias(REASON_COLUMN),
    )


def count_clean_and_rejected(classified: DataFrame) -> DataFrame:
    """Count clean (`filas_limpias`) and rejected (`filas_con_error`) rows per table in `classify_rows` output."""
    is_clean = F.col(REASON_COLUMN) == ""
    return classified.groupBy("tabla").agg(
        F.count_if(is_clean).alias("filas_limpias"),
        F.count_if(~is_clean).alias("filas_con_error"),
    )


def count_rejections(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows (`filas`) that violate each rule (`regla`), per table and column.

    A single scan emits each row's violations and its key value. Duplicate keys are then counted
    by aggregation, which avoids a join back to the rows.
    """

    def build_findings(
        rule: Rule, names: Column, value: Column | None = None
    ) -> Column:
        fields = [
            F.lit(rule.name).alias("regla"),
            F.lit(value).cast("string").alias("value"),
        ]
        return F.transform(names, lambda name: F.struct(name.alias("columna"), *fields))

    key_findings = build_findings(
        Rule.DUPLICADO_EN_PK, F.array_compact(F.array("key.columna")), _key_value()
    )
    cell_findings = [
        build_findings(rule, F.array_distinct(names))
        for rule, names in _single_row_failures().items()
    ]
    return (
        lookup_join(rows, rules, ["tabla"])
        .select("tabla", F.inline(F.concat(key_findings, *cell_findings)))
        .groupBy("tabla", "regla", "columna", "value")
        .count()
        .filter((F.col("regla") != Rule.DUPLICADO_EN_PK.name) | (F.col("count") > 1))
        .groupBy("tabla", "regla", "columna")
        .agg(F.sum("count").alias("filas"))
    )


def estimate_quality(
    schema: SourceSchema, catalog: DataFrame, sample_size: int = 1000
) -> DataFrame:
    """Estimate the percentage of rows that pass the character and email rules from a sample of each table.

    The sample is the `sample_size` rows with the lowest `row_id` hash, so it is uniform, without
    replacement and deterministic. Rows whose hash is far above the expected cutoff are filtered out
    first, so the window ranks only about twice the sample size regardless of table size.
    """
    counts = count_rows_per_table(schema.rows).join(
        catalog.select("tabla").distinct(), "tabla"
    )
    tables = LookupTable(counts.join(_build_layouts(schema), "tabla", "left"))
    normalized_hash = F.xxhash64("row_id") / 2.0**64 + 0.5
    # The probability that fewer than `sample_size` rows pass this filter is below 1e-40 for any size.
    is_candidate = normalized_hash * F.col("filas") <= 2 * sample_size + 100
    rows = schema.rows
    if not tables.can_broadcast:
        # The join below will shuffle the rows, so prefilter the largest tables first.
        largest = (
            tables.rows.select("tabla", "filas")
            .orderBy(F.desc("filas"))
            .limit(_MAX_PREFILTERED_TABLES)
        )
        rows = rows.join(F.broadcast(largest), "tabla", "left")
        rows = rows.filter(F.col("filas").isNull() | is_candidate).drop("filas")
    is_invalid = F.col("kept").isNotNull() & (
        F.array_size(F.concat(_corrupt_columns(), _invalid_email_columns())) > 0
    )
    candidates = (
        lookup_join(rows, tables, ["tabla"])
        .filter(is_candidate)
        .withColumn("fails", is_invalid)
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("tabla").orderBy(normalized_hash, "row_id")
    )
    return (
        candidates.withColumn("place", sample_rank)
        .filter(F.col("place") <= sample_size)
        .groupBy("tabla", "filas")
        .agg(
            F.count("*").alias("muestra"),
            (100.0 * F.count_if(~F.col("fails")) / F.count("*")).alias(
                "indice_estimado"
            ),
        )
    )


def get_skipped_columns(schema: SourceSchema) -> DataFrame:
    """Return the heavy and binary columns that the row audit skips, and whether each is in the primary key."""
    keyword = F.col("palabra")
    return (
        schema.columns.withColumn(
            "palabra", find_first_keyword(F.col("columna"), HEAVY_COLUMN_KEYWORDS)
        )
        .filter(keyword.isNotNull() | is_binary_type(F.col("data_type")))
        .join(get_primary_keys(schema), "tabla", "left")
        .select(
            *COLUMN_KEY,
            "columna",
            F.when(keyword.isNotNull(), "PESADA").otherwise("BINARIA").alias("motivo"),
            keyword,
            F.array_contains("key_columns", F.col("columna"))
            .eqNullSafe(True)
            .alias("es_clave"),
        )
    )
