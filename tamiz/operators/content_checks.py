"""Data quality checks beyond the row rules: blanks, encoding errors, invalid dates and email addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.figures import or_zero
from tamiz.functions.names import is_email_name
from tamiz.functions.text import (
    has_illegal_chars,
    is_corrupt,
    is_email,
    is_full_match,
    strip_illegal,
)
from tamiz.functions.times import leading_time
from tamiz.functions.type_maps import is_binary_type, is_time_type
from tamiz.operators.cells import (
    COLUMN_KEY,
    prefilter_cells,
    explode_non_null_cells,
    with_column_names,
    count_rows_per_table,
)
from tamiz.sources.schema import SourceSchema

# Matches text containing only spaces, control characters and replacement characters.
BLANK = r"[\x00-\x20\x{FFFD}]*"


def find_mandatory_violations(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Find columns with nulls or blanks that the data dictionary or a catalog entry declares mandatory."""
    not_null_columns = entries.select(
        "tabla", F.explode("not_null").alias("columna"), F.lit(True).alias("listed")
    ).distinct()
    mandatory = (
        schema.columns.join(not_null_columns, ["tabla", "columna"], "left")
        .select(
            *COLUMN_KEY,
            "columna",
            (F.col("nullable") == "N").alias("por_diccionario"),
            F.col("listed").isNotNull().alias("por_catalogo"),
        )
        .filter(F.col("por_diccionario") | F.col("por_catalogo"))
    )
    statistics = (
        prefilter_cells(schema.rows, mandatory)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("filled"),
            F.count_if(is_full_match(F.col("value"), BLANK)).alias("en_blanco"),
        )
    )
    return (
        mandatory.join(count_rows_per_table(schema.rows), "tabla")
        .join(statistics, COLUMN_KEY, "left")
        .select(
            *mandatory.columns,
            "filas",
            (F.col("filas") - or_zero("filled")).alias("nulos"),
            or_zero("en_blanco"),
        )
        .filter(F.col("nulos") + F.col("en_blanco") > 0)
    )


def find_row_length_mismatches(schema: SourceSchema) -> DataFrame:
    """Find tables with rows shorter (`cortas`) or longer (`largas`) than the data dictionary declares.

    The audit reads missing cells as null and ignores extra cells, so it would not detect a schema
    change during extraction.
    """
    expected_widths = schema.columns.groupBy("tabla").agg(
        F.max("column_id").alias("columnas")
    )
    actual_widths = schema.rows.groupBy(
        "tabla", F.array_size("cells").alias("width")
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        actual_widths.join(expected_widths, "tabla")
        .groupBy("tabla", "columnas")
        .agg(
            F.sum("count").alias("filas"),
            count_rows_where(F.col("width") < F.col("columnas")).alias("cortas"),
            count_rows_where(F.col("width") > F.col("columnas")).alias("largas"),
        )
        .filter(F.col("cortas") + F.col("largas") > 0)
    )


def find_encoding_errors(schema: SourceSchema) -> DataFrame:
    """Count the characters removed by cleaning and the cells left with a question mark, per affected non-binary column."""
    value, removed = F.col("value"), F.col("removed")
    illegal_char_count = F.when(
        has_illegal_chars(value), F.length(value) - F.length(strip_illegal(value))
    ).otherwise(0)
    statistics = (
        explode_non_null_cells(schema.rows)
        .withColumn("removed", illegal_char_count)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("celdas"),
            F.count_if(removed > 0).alias("celdas_afectadas"),
            F.sum(removed).alias("caracteres_quitados"),
            F.count_if((removed > 0) & (removed == F.length(value))).alias(
                "celdas_vaciadas"
            ),
            F.count_if(is_corrupt(value)).alias("celdas_con_interrogacion"),
        )
        .filter(F.col("celdas_afectadas") + F.col("celdas_con_interrogacion") > 0)
    )
    return with_column_names(
        statistics, schema.columns.filter(~is_binary_type(F.col("data_type")))
    )


def find_invalid_dates(
    schema: SourceSchema, min_year: int = 1900, max_year: int = 2100
) -> DataFrame:
    """Count malformed and out-of-range values per date column, and report the min and max of the valid values."""
    time = F.col("time")
    in_range = F.year(time).between(min_year, max_year)
    columns = schema.columns.filter(is_time_type(F.col("data_type")))
    statistics = (
        prefilter_cells(schema.rows, columns)
        .withColumn("time", leading_time(F.col("value")))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("celdas"),
            F.count_if(time.isNull()).alias("mal_formadas"),
            F.count_if(~in_range).alias("fuera_de_rango"),
            F.min(F.when(in_range, time)).cast("string").alias("minima"),
            F.max(F.when(in_range, time)).cast("string").alias("maxima"),
        )
    )
    return with_column_names(statistics, columns)


def find_email_columns(schema: SourceSchema, entries: DataFrame) -> DataFrame:
    """Find columns where at least half of the non-null values are email addresses. No addresses are returned.

    `nombre_delata` is true if the name identifies it as an email column, so the audit validates it.
    `sin_marcar` is true if no catalog entry marks its table as sensitive.
    """
    value = F.col("value")
    statistics = (
        explode_non_null_cells(schema.rows)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("celdas"),
            F.count_if(value.contains("@") & is_email(strip_illegal(value))).alias(
                "correos"
            ),
        )
        .filter(2 * F.col("correos") >= F.col("celdas"))
    )
    sensitive_tables = (
        entries.filter(F.col("sensible")).select("tabla", "sensible").distinct()
    )
    return (
        with_column_names(statistics, schema.columns)
        .join(sensitive_tables, "tabla", "left")
        .withColumns(
            {
                "nombre_delata": is_email_name(F.col("columna")),
                "sin_marcar": F.col("sensible").isNull(),
            }
        )
        .drop("sensible")
    )
