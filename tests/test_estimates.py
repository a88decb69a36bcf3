"""Check estimates against exact results and schema similarity search against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tamiz.operators.copies import find_similar_schemas
from tamiz.operators.schema_rules import estimate_quality
from tamiz.queries import profiles, rows
from tamiz.queries import sql_terms as sql
from tests.building import make_catalog, make_df, make_source_schema
from tests.comparing import assert_same_rows, connect

LARGE_ROW_COUNT = 60_000


def create_large_table(spark, num_partitions):
    """Build a one-table source schema with a unique ID, 5,000 CODE values and a synthetic corrupt NOTE in the first 30% of rows."""
    schema = make_source_schema(spark, {"T": ("ID:NUMBER CODE:NUMBER NOTE", [])})
    id_col = F.col("id")
    cells = F.array(
        id_col.cast("string"),
        (id_col % 5000).cast("string"),
        F.when(id_col < 0.3 * LARGE_ROW_COUNT, "?"),
    )
    shuffled_df = (
        spark.range(LARGE_ROW_COUNT)
        .repartition(num_partitions)
        .sortWithinPartitions(F.rand(num_partitions))
    )
    schema.rows = shuffled_df.select(
        id_col.alias("row_id"), F.lit("T").alias("tabla"), cells.alias("cells")
    )
    return schema


def run_reference_query(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_cardinality_of_small_columns_is_exact(spark, awkward):
    counts_sql = f"SELECT tabla, column_id, no_nulos, distintos FROM ({profiles.SCHEMA_COLUMN_STATISTICS_SQL})"
    expected = run_reference_query(awkward, f"{counts_sql} WHERE no_nulos > 0")
    assert_same_rows(
        profiles.approx_column_cardinality(spark, awkward).collect(), expected
    )


def test_quantiles_are_within_rank_tolerance_on_edge_case_data(spark, awkward):
    numeric_values_sql = rf"""WITH {sql.LEGACY_CTES} SELECT tabla, column_id, v FROM cell
        WHERE {sql.NUMERIC} AND regexp_full_match(v, '-?[0-9]{{1,38}}(\.[0-9]+)?')"""
    values_by_column = defaultdict(list)
    for table, column_id, text in run_reference_query(awkward, numeric_values_sql):
        values_by_column[table, column_id].append(float(text))
    estimates = profiles.approx_numeric_quantiles(spark, awkward).collect()
    assert len(estimates) == len(values_by_column)
    for row in estimates:
        values = values_by_column[row.tabla, row.column_id]
        assert (row.n, row.minimo, row.maximo) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * row.n + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * row.n - 1
            )


def test_sampled_quality_is_exact_for_small_tables(spark, awkward):
    exact_quality_sql = f"""WITH {sql.AUDIT_CTES}
        SELECT table_name, count(*), count(*), 100 * avg((row_id NOT IN (
            SELECT row_id FROM kept WHERE contains(v, '?') OR ({sql.IS_EMAIL_COLUMN} AND NOT {sql.is_valid_email("v")})))::INT)
        FROM source_rows JOIN catalog_entries ON tabla = table_name AND catalog_name = 'masivas' GROUP BY 1"""
    assert_same_rows(
        rows.sampled_quality_estimate(spark, awkward).collect(),
        run_reference_query(awkward, exact_quality_sql),
    )


def test_sampling_is_unbiased_and_deterministic(spark):
    first, second = (
        estimate_quality(create_large_table(spark, n), make_catalog(spark, "T")).first()
        for n in (1, 7)
    )
    assert first == second
    assert (first.filas, first.muestra, first.indice_estimado) == (
        LARGE_ROW_COUNT,
        1000,
        pytest.approx(70, abs=5),
    )


def test_estimates_match_with_broadcast_disabled(spark, awkward, request):
    def collect_estimates():
        quality_df = estimate_quality(
            create_large_table(spark, 3), make_catalog(spark, "T")
        )
        return (
            quality_df.collect()
            + profiles.approx_numeric_quantiles(spark, awkward).collect()
        )

    with_broadcast = collect_estimates()
    request.getfixturevalue("without_broadcast")
    assert_same_rows(collect_estimates(), with_broadcast)


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_finds_all_frequent_values_with_exact_counts(spark, data, request):
    data_dir = request.getfixturevalue(data)
    table = pq.read_table(
        f"{data_dir}/applications.parquet",
        columns=["id_tramite", "id_persona", "id_puesto"],
    )
    counts = Counter(
        pair for row in table.to_pylist() for pair in row.items() if pair[1] is not None
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if 200 * count >= len(table)
    ]
    assert_same_rows(profiles.frequent_key_values(spark, data_dir).collect(), expected)


def test_finds_all_similar_schema_pairs_across_column_counts(spark):
    rng = random.Random(0)
    schemas = {}
    for width in (5, 9, 20, 22, 40, 44, 205):
        for variant in range(12):
            column_ids = rng.sample(
                range(width + width // 8 + 1), width - rng.randint(0, width // 6)
            )
            schemas[f"T{width}_{variant}"] = {
                f"C{column_id}" for column_id in column_ids
            }
    expected = [
        (
            a,
            b,
            len(schemas[a] & schemas[b]),
            len(schemas[a] & schemas[b]) / len(schemas[a] | schemas[b]),
        )
        for a, b in combinations(sorted(schemas), 2)
        if 5 * len(schemas[a] & schemas[b]) >= 4 * len(schemas[a] | schemas[b])
    ]
    columns_df = make_df(
        spark,
        "tabla string, columna string",
        [(table, name) for table in schemas for name in schemas[table]],
    )
    assert len(expected) > 20
    assert_same_rows(find_similar_schemas(columns_df).collect(), expected)
