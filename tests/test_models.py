"""Tests for the models, evaluated on held-out labels and injected findings. All values are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tamiz.models.anomalies import find_anomalous_cells
from tamiz.models.relationships import discover_foreign_keys
from tamiz.models.sensitivity import score_sensitivity
from tamiz.operators import containment
from tamiz.operators.containment import CLASS, find_containments
from tamiz.queries import sql_terms as sql
from tamiz.queries.estate import catalog_entries, legacy_schema
from tamiz.runtime.scratch import shared_folder
from tests.building import (
    as_dict,
    make_catalog,
    get_file_mtimes,
    make_df,
    make_source_schema,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows, connect

# Sentinel and placeholder values present in the sample data.
SENTINEL_PATTERN = (
    "9{9}|9{22}|N/A|S/N|NO TIENE|ninguno|-|(9999-12-31|0000-00-00|-4712).*"
)
PASSING_CELLS_SQL = f"""
WITH {sql.AUDIT_CTES},
failing AS (
    SELECT row_id FROM kept JOIN pks USING (tabla) WHERE columna = pk_columns[-1]
    QUALIFY count(*) OVER (PARTITION BY tabla, v) > 1
    UNION SELECT row_id FROM kept JOIN catalog_entries USING (tabla)
    WHERE v IS NULL AND list_contains(not_null, columna)
    UNION SELECT row_id FROM kept WHERE contains(v, '?') OR ({sql.IS_EMAIL_COLUMN} AND NOT {sql.is_valid_email("v")}))
SELECT row_id, column_id, regexp_full_match(v, '{SENTINEL_PATTERN}')
FROM kept ANTI JOIN failing USING (row_id) WHERE v IS NOT NULL
"""


def test_sensitivity_falls_back_to_prior_with_single_class(spark):
    scores = score_sensitivity(
        make_catalog(spark, "A", "B"), make_source_schema(spark, {}).columns
    )
    assert collect_sorted_values(scores, "probabilidad") == [0.25, 0.25]


def test_detects_exactly_the_injected_anomalies(spark):
    rng = random.Random(0)
    rows = [
        [
            str(rng.randint(18, 65)),
            f"{rng.randint(2005, 2025)}-01-01 00:00:00",
            f"AB-{i}",
            rng.choice("SSSSN"),
        ]
        for i in range(100)
    ]
    injected = {
        (1, 0, "999999999"): "VALOR_EXTREMO",
        (2, 0, "-1"): "SIGNO_RARO",
        (3, 0, "S/N"): "FORMATO_RARO",
        (4, 1, "9999-12-31 00:00:00"): "VALOR_EXTREMO",
        (5, 1, "1900-01-01 00:00:00"): "VALOR_EXTREMO",
        (6, 2, " "): "FORMATO_RARO",
        **{(row_id, 2, "XX-0"): "VALOR_REPETIDO" for row_id in range(10, 16)},
    }
    for row_id, column_index, value in [*injected, (7, 0, "999999999")]:
        rows[row_id - 1][column_index] = value
    rows[6][3] = "?"
    schema = make_source_schema(
        spark, {"T": ("AGE:NUMBER SINCE:DATE CODE FLAG", [*rows, [], [None] * 5])}
    )
    anomalies = find_anomalous_cells(schema, make_catalog(spark, "T"))
    assert {
        (row.row_id, row.column_id - 1, row.valor): row.motivo
        for row in anomalies.collect()
    } == injected


def test_anomaly_detection_excludes_invalid_rows_in_all_tables(spark):
    valid_rows = [[str(i), str(20 + i), "x", "a@b.org"] for i in range(30)]
    invalid_rows = [
        ["0", "x", "a@b.org"],
        ["31", None, "a@b.org"],
        ["32", "?", "a@b.org"],
        ["33", "x", "nobody"],
    ]
    table_spec = (
        "ID AGE:NUMBER NAME EMAIL",
        [[key, "999999999", *rest] for key, *rest in invalid_rows + [["34", "x"]]]
        + valid_rows,
    )
    schema = make_source_schema(
        spark,
        {"MASSIVE": table_spec, "UNLISTED": table_spec},
        {"MASSIVE": "ID", "UNLISTED": "ID"},
    )
    entries = make_catalog(spark, "MASSIVE", name="masivas").withColumn(
        "not_null", F.lit(["NAME"])
    )
    # Only the catalog makes NAME mandatory, so the unlisted table's second row passes validation.
    assert collect_sorted_values(find_anomalous_cells(schema, entries), "row_id") == [
        5,
        35 + 2,
        35 + 5,
    ]


@pytest.mark.parametrize("digit", ["9", "8"])
def test_detects_sample_sentinels_regardless_of_digit(spark, medium, digit):
    def replace_sentinel_digits(cell):
        return F.when(
            cell.rlike(f"^({SENTINEL_PATTERN})$"), F.translate(cell, "9", digit)
        ).otherwise(cell)

    schema = legacy_schema(spark, medium)
    schema.rows = schema.rows.withColumn(
        "cells", F.transform("cells", replace_sentinel_digits)
    )
    flagged = find_anomalous_cells(schema, catalog_entries(spark, medium)).collect()
    with connect(medium) as connection:
        is_sentinel = {
            cell[:2]: cell[2] for cell in connection.sql(PASSING_CELLS_SQL).fetchall()
        }
    true_positives = sum(is_sentinel[cell.row_id, cell.column_id] for cell in flagged)
    assert true_positives > 0.9 * sum(
        is_sentinel.values()
    ) and true_positives > 0.35 * len(flagged)
    assert all(0 < cell.puntaje < float("inf") for cell in flagged)


def test_finds_all_keys_meeting_containment_threshold(spark):
    rng = random.Random(1)
    keys = {f"K{i}": set(rng.sample(range(12), rng.randint(8, 12))) for i in range(40)}
    columns = {
        f"C{i}": {value: rng.randint(1, 4) for value in rng.sample(range(14), 5)}
        for i in range(60)
    }
    child_values = [
        (name, 1, "ID", str(value), count)
        for name in columns
        for value, count in columns[name].items()
    ]
    key_values = [(key, "ID", str(value)) for key in keys for value in keys[key]]
    class_members, containments = find_containments(
        make_df(
            spark,
            "tabla string, column_id int, key_name string, value string, count bigint",
            child_values,
        ),
        make_df(spark, "parent string, key_name string, value string", key_values),
        0.8,
    )
    expected_ratios = [
        (
            name,
            key,
            sum(count for value, count in counts.items() if value in values)
            / sum(counts.values()),
        )
        for name, counts in columns.items()
        for key, values in keys.items()
    ]
    actual = (
        containments.join(class_members, CLASS)
        .select("tabla", "parent", "contencion")
        .collect()
    )
    assert_same_rows(actual, [row for row in expected_ratios if row[2] >= 0.8])
    assert 0.8 in {row.contencion for row in actual} and class_members.select(
        "class"
    ).distinct().count() < len(keys)


def test_finds_parent_despite_low_cardinality_keys_and_flags_ties(spark):
    def make_key_table(column_name, values):
        return column_name, [[str(value)] for value in values]

    tables = {
        "SHOP": make_key_table("ID_SHOP", range(30)),
        "A": make_key_table("ID_SHOP", range(5)),
        "B": make_key_table("ID_SHOP", range(5, 10)),
        "X": make_key_table("ID_TAX", range(3)),
        "Y": make_key_table("ID_TAX", range(3)),
        **{
            f"ZONE_{serial}": make_key_table("ID_ZONE", range(3))
            for serial in (7, 410, 418, 421)
        },
        "SALE_420": (
            "ID ID_SHOP ID_TAX ID_ZONE",
            [[str(i), str(i), "1", "2"] for i in range(10)],
        ),
    }
    primary_keys = {
        name: column_spec.split()[0] for name, (column_spec, _) in tables.items()
    }
    discovered = discover_foreign_keys(make_source_schema(spark, tables, primary_keys))
    assert_same_rows(
        discovered.select(
            "columna",
            "tabla_padre",
            "evidencia",
            "alternativas",
            "ambigua",
            "confianza",
        ).collect(),
        [
            ("ID_SHOP", "SHOP", "NOMBRE", 0, False, 1.0),
            ("ID_TAX", "X", "VALORES", 1, True, 0.5),
            ("ID_ZONE", "ZONE_418", "SERIE", 3, False, 1.0),
        ],
    )


@pytest.mark.parametrize("block_weight", [None, 600])
def test_columns_matching_all_keys_do_not_materialize_cross_product(
    spark, monkeypatch, block_weight
):
    if block_weight:
        monkeypatch.setattr(containment, "BLOCK_WEIGHT", block_weight)
    zones = {
        f"ZONE_{serial}": ("ID_ZONE", [["1"], ["2"], [str(serial)]])
        for serial in range(100, 900, 20)
    }
    sales = {
        f"SALE_{serial}": ("AMOUNT ID_ZONE", [["9", "1"], ["9", "2"]])
        for serial in range(90, 900, 20)
    }
    mtimes_before = get_file_mtimes(shared_folder(spark))
    discovered = discover_foreign_keys(
        make_source_schema(spark, zones | sales, dict.fromkeys(zones, "ID_ZONE"))
    )
    serial_matches = [
        (
            f"SALE_{serial + 10}",
            f"ZONE_{serial}",
            "SERIE",
            39,
            False,
            1 / min(position, 3),
        )
        for position, serial in enumerate(range(100, 900, 20), 1)
    ]
    assert_same_rows(
        discovered.select(
            "tabla", "tabla_padre", "evidencia", "alternativas", "ambigua", "confianza"
        ).collect(),
        [("SALE_90", "ZONE_100", "NOMBRE", 39, True, 1 / 40), *serial_matches],
    )
    new_files = [
        path
        for path in get_file_mtimes(shared_folder(spark)).keys() - mtimes_before
        if path.suffix == ".parquet"
    ]
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < len(
        zones
    ) * len(sales)


def test_discovers_exactly_the_injected_foreign_keys(spark):
    def make_rows_with_ids(*columns):
        return [
            [str(i), *[None if v is None else str(v) for v in row]]
            for i, row in enumerate(zip(*columns))
        ]

    sales = make_rows_with_ids([*range(20, 29), 999, None], "abcdefghijk", range(11))
    stock = ("ID_STOCK ID_SHOP", make_rows_with_ids([1, 2]))
    tables = {
        "SHOP": ("ID_SHOP NAME", make_rows_with_ids(range(30))),
        "KIOSK": ("ID_SHOP ID_SHOP_MAIN", make_rows_with_ids([0, 0, 1])),
        "SALE": ("ID_SALE FK_ID_SHOP ID_SHOP_OLD AMOUNT", sales),
        "STOCK": stock,
        "STOCK_BK2025": stock,
    }
    primary_keys = {
        "SHOP": "ID_SHOP",
        "KIOSK": "ID_SHOP",
        "SALE": "ID_SALE",
        "STOCK": "ID_STOCK",
    }
    discovered = discover_foreign_keys(
        make_source_schema(spark, tables, primary_keys, [("STOCK", "ID_SHOP", "SHOP")])
    )
    assert_same_rows(
        discovered.select(
            "tabla", "columna", "tabla_padre", "contencion", "evidencia"
        ).collect(),
        [
            ("SALE", "FK_ID_SHOP", "SHOP", 0.9, "NOMBRE"),
            ("KIOSK", "ID_SHOP_MAIN", "KIOSK", 1.0, "PROPIA"),
            ("STOCK_BK2025", "ID_SHOP", "SHOP", 1.0, "COPIA"),
        ],
    )


def test_first_column_of_keyless_table_is_foreign_key_unless_row_identifier(spark):
    shops = [[str(i)] for i in range(5)]
    tables = {
        "SHOP": ("ID_SHOP", shops),
        "ITEM": ("ID_ITEM", [["a"], ["b"]]),
        "SALE": ("ID_SHOP ID_ITEM", [[*shop, item] for shop in shops for item in "ab"]),
        "STALL": ("ID_SHOP", shops),
        "SHOP_BK2025": ("ID_SHOP", shops + shops[:1]),
        "BILL": ("ID_BILL LINE", [["7", "1"], ["7", "2"]]),
        "BILL_BK2025": ("ID_BILL LINE", [["7", "1"], ["7", "2"]]),
    }
    primary_keys = {"SHOP": "ID_SHOP", "ITEM": "ID_ITEM", "BILL": "ID_BILL LINE"}
    discovered = discover_foreign_keys(
        make_source_schema(spark, tables, primary_keys)
    ).filter(~F.col("tabla").isin(*primary_keys))
    assert_same_rows(
        discovered.select("tabla", "columna", "tabla_padre", "contencion").collect(),
        [("SALE", "ID_SHOP", "SHOP", 1.0), ("SALE", "ID_ITEM", "ITEM", 1.0)],
    )


def test_recovers_most_held_out_foreign_keys(spark, medium):
    schema = legacy_schema(spark, medium)
    table_by_constraint = as_dict(schema.constraints, "constraint_name", "tabla")
    declared = schema.constraints.filter("r_owner = 'LEGADO'").join(
        schema.constraint_columns, "constraint_name"
    )
    expected = {
        (row.tabla, row.columna): table_by_constraint.get(row.r_constraint_name)
        for row in declared.collect()
    }
    schema.constraints = schema.constraints.filter("constraint_type <> 'R'")
    discovered = {
        (row.tabla, row.columna): row.tabla_padre
        for row in discover_foreign_keys(schema).collect()
    }
    recovered = expected.keys() & discovered.keys()
    assert len(recovered) > 0.7 * len(expected)
    assert sum(
        expected[column] == discovered[column] for column in recovered
    ) > 0.8 * len(recovered)
