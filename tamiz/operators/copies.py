"""Detect redundant tables before migration: exact duplicates, backups and near-identical schemas."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.digests import digest
from tamiz.functions.figures import or_zero
from tamiz.functions.text import regexp_extract_or_null
from tamiz.operators.cells import collect_in_column_order, count_rows_per_table
from tamiz.operators.joins import lookup_join
from tamiz.operators.keys import extract_key_values
from tamiz.runtime.scratch import materialize
from tamiz.sources.schema import SourceSchema

BACKUP_NAME_PATTERN = r"(?s)\A(.+)_BK[0-9]{4}\z"
# Three 60-bit chunks of a SHA-256 hash; their sums cannot overflow a decimal below 10^19 rows.
_DIGEST_PIECES, _HEX_DIGITS_PER_PIECE = 3, 15
# Minimum column count -> column names per signature. Wide layouts use shorter signatures to avoid generating too many.
_SIGNATURE_LENGTHS = {200: 1, 40: 2, 20: 3, 0: 4}
MIN_LAYOUT_COLUMNS = 5


def find_duplicate_tables(schema: SourceSchema) -> DataFrame:
    """Find tables with identical column names and rows, with each group's minimum table name and size.

    Each table is fingerprinted by summing the SHA-256 hashes of its rows, which is order-independent,
    accounts for duplicate rows and avoids shuffling them. The probability of a collision on 180 bits
    of this sum is negligible.
    """

    def extract_hash_chunk(index: int) -> Column:
        digits = F.substring(
            "digest", 1 + index * _HEX_DIGITS_PER_PIECE, _HEX_DIGITS_PER_PIECE
        )
        return F.conv(digits, 16, 10).cast("bigint").cast("decimal(38,0)")

    checksums = (
        schema.rows.select("tabla", F.sha2(F.to_json("cells"), 256).alias("digest"))
        .groupBy("tabla")
        .agg(
            F.count("*").alias("filas"),
            F.array(
                *[F.sum(extract_hash_chunk(index)) for index in range(_DIGEST_PIECES)]
            ).alias("content"),
        )
    )
    layouts = schema.columns.groupBy("tabla").agg(
        collect_in_column_order("columna")["columna"].alias("layout")
    )
    fingerprint = digest(F.struct("layout", "filas", "content")).alias("fingerprint")
    tables = materialize(
        checksums.join(layouts, "tabla").select("tabla", "filas", fingerprint)
    )
    groups = (
        tables.groupBy("fingerprint")
        .agg(
            F.min("tabla").alias("representante"), F.count("*").alias("tablas_en_grupo")
        )
        .filter(F.col("tablas_en_grupo") > 1)
    )
    return lookup_join(tables, groups, ["fingerprint"]).select(
        "tabla", "representante", "tablas_en_grupo", "filas"
    )


def compare_backups(schema: SourceSchema) -> DataFrame:
    """Count the rows that each `<name>_BK<year>` table shares with `<name>` and the rows unique to either side.

    Rows are compared on their common columns, and every occurrence of a duplicate row is counted.
    """
    tables = schema.tables.join(
        schema.columns.groupBy("tabla").agg(
            F.map_from_entries(F.collect_list(F.struct("columna", "column_id"))).alias(
                "ids"
            )
        ),
        "tabla",
        "left",
    )
    backups = tables.select(
        F.col("tabla").alias("copia"),
        regexp_extract_or_null(F.col("tabla"), BACKUP_NAME_PATTERN).alias("original"),
        F.col("ids").alias("copia_ids"),
    )
    originals = tables.select(
        F.col("tabla").alias("original"), F.col("ids").alias("original_ids")
    )
    common_columns = F.sort_array(
        F.array_intersect(F.map_keys("copia_ids"), F.map_keys("original_ids"))
    )
    pairs = materialize(
        backups.join(originals, "original").withColumn(
            "common", F.coalesce(common_columns, F.array())
        )
    )
    shared_counts = _count_shared_rows(schema.rows, pairs)
    for side in ("original", "copia"):
        pairs = pairs.join(
            count_rows_per_table(schema.rows).toDF(side, f"{side}_rows"), side, "left"
        )
    rows_in_both = or_zero("en_ambas")
    return pairs.join(shared_counts, "copia", "left").select(
        "copia",
        "original",
        F.array_size("common").cast("bigint").alias("columnas_comunes"),
        rows_in_both,
        (or_zero("original_rows") - rows_in_both).alias("solo_original"),
        (or_zero("copia_rows") - rows_in_both).alias("solo_copia"),
    )


def _count_shared_rows(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count shared rows (`en_ambas`) per backup. An original is read once for all backups with the same common columns."""

    def select_side(side: str, backup: Column | None) -> DataFrame:
        return pairs.select(
            F.col(side).alias("tabla"),
            F.lit(backup).alias("copia"),
            digest(F.struct("original", "common")).alias("comparison"),
            F.transform(
                "common", lambda column_name: F.col(f"{side}_ids")[column_name]
            ).alias("column_ids"),
        )

    sides = select_side("copia", F.col("copia")).unionByName(
        select_side("original", None).distinct()
    )
    counts = (
        extract_key_values(rows, sides)
        .groupBy("copia", digest(F.struct("comparison", "key")).alias("row"))
        .count()
    )
    # Each window partition has at most one count for the original and one for each of its backups.
    original_count = F.sum(
        F.when(F.col("copia").isNull(), F.col("count")).otherwise(0)
    ).over(Window.partitionBy("row"))
    shared_counts = counts.withColumn("shared", F.least("count", original_count))
    return shared_counts.groupBy("copia").agg(F.sum("shared").alias("en_ambas"))


def find_similar_schemas(
    columns: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all table pairs whose sets of column names (layouts) have a Jaccard similarity of at least `threshold`.

    Layouts are deduplicated and compared only if they share a signature, so the search is exact
    without a cross join. Only the matching layout pairs are expanded back into tables.
    """
    if not Fraction(4, 5) <= threshold <= 1:
        raise ValueError("The threshold must lie between 4/5 and 1.")
    tables = materialize(
        columns.groupBy("tabla")
        .agg(F.sort_array(F.collect_set("columna")).alias("names"))
        .filter(F.array_size("names") >= MIN_LAYOUT_COLUMNS)
        .withColumn("layout", digest(F.col("names")))
    )
    layouts = tables.select("layout", "names").distinct()
    self_pairs = layouts.select(
        F.col("layout").alias("layout_a"), F.col("layout").alias("layout_b")
    )
    pairs = _generate_candidate_pairs(layouts, threshold).unionByName(self_pairs)
    for side in "ab":
        pairs = lookup_join(
            pairs, layouts.toDF(f"layout_{side}", f"names_{side}"), [f"layout_{side}"]
        )
    intersection_size = F.col("comunes")
    union_size = F.array_size("names_a") + F.array_size("names_b") - intersection_size
    pairs = materialize(
        pairs.withColumn(
            "comunes",
            F.array_size(F.array_intersect("names_a", "names_b")).cast("bigint"),
        )
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "layout_a",
            "layout_b",
            intersection_size,
            (intersection_size / union_size).alias("similitud"),
        )
    )
    table_layouts = tables.select("layout", "tabla")
    pairs = lookup_join(table_layouts.toDF("layout_a", "a"), pairs, ["layout_a"])
    pairs = lookup_join(pairs, table_layouts.toDF("layout_b", "b"), ["layout_b"])
    return pairs.filter(
        (F.col("layout_a") != F.col("layout_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("tabla_a"),
        F.greatest("a", "b").alias("tabla_b"),
        "comunes",
        "similitud",
    )


def _generate_candidate_pairs(layouts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct layouts that share a signature, which includes every similar pair.

    Each layout's column names are sorted by ascending global frequency. For a layout of n names, at most
    d = n - ceil(threshold * n) can be missing from a similar layout, so the first k shared names are
    among its first d + k. Each k-combination of that prefix is a signature. Combining several rare names
    is far more selective than the single name used in standard prefix filtering.
    """
    names = layouts.select("layout", F.explode("names").alias("name"))
    names_by_frequency = (
        lookup_join(names, names.groupBy("name").count(), ["name"])
        .groupBy("layout")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "name")))["name"].alias(
                "names"
            )
        )
    )
    size = F.array_size("names")
    max_skips = F.floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    ).cast("int")

    def get_signature_length(layout_size: Column) -> Column:
        return F.coalesce(
            *[
                F.when(layout_size >= min_size, length)
                for min_size, length in _SIGNATURE_LENGTHS.items()
            ]
        )

    # A pair uses its smaller layout's signature length, so include the lengths of all smaller layouts that could match.
    lengths = F.sequence(
        get_signature_length(size), get_signature_length(size - max_skips)
    )
    expanded = names_by_frequency.select(
        "layout",
        "names",
        F.explode(lengths).alias("length"),
        F.lit(0).alias("skipped"),
        F.lit(0).alias("signature"),
    )
    for position in range(max(_SIGNATURE_LENGTHS.values())):
        needs_name = F.col("length") > position
        skipped = F.col("skipped")
        expanded = expanded.withColumn(
            "skipped",
            F.explode(
                F.sequence(skipped, F.when(needs_name, max_skips).otherwise(skipped))
            ),
        )
        next_name = F.when(needs_name, F.get("names", skipped + position))
        expanded = expanded.withColumn("signature", F.xxhash64("signature", next_name))
    signatures = materialize(expanded.select("signature", "layout"))
    pairs = lookup_join(
        signatures.toDF("signature", "layout_a"),
        signatures.toDF("signature", "layout_b"),
        ["signature"],
    )
    return (
        pairs.filter(F.col("layout_a") < F.col("layout_b")).drop("signature").distinct()
    )
