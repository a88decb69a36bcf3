"""Tests for inventory run outputs, reruns, interruptions and failures. The corrupt text is synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tamiz.functions.figures import SizeTiers
from tamiz.operators.schema_rules import classify_rows, build_schema_rules
from tamiz.plans import inventory_run, master_report
from tamiz.plans.inventory_run import Inventories, run_inventory
from tamiz.plans.master_report import MasterReport
from tamiz.plans.run_log import read_run_log
from tamiz.plans.waves import Waves
from tamiz.queries import profiles
from tamiz.queries.estate import catalog_entries, legacy_schema
from tamiz.runtime.scratch import materialize, write_and_read
from tamiz.sources.tables import DECLARED_SCHEMAS
from tests.building import (
    as_dict,
    make_catalog,
    with_read_counter,
    get_file_mtimes,
    make_df,
    paths_to_scans,
    make_source_schema,
    undo_last_commit,
    collect_sorted_values,
)

TIERS = SizeTiers(few_below=3, massive_above=5)
TABLES = {
    "123": (
        "ID:NUMBER NAME IMG FOTO:BLOB",
        [["1", "a\x01", "?", "FF"], ["2", "b?"], ["3", None], ["3", "c"]],
    ),
    "BIG": ("ID", [[str(number)] for number in range(6)]),
    "EMPTY": ("ID", []),
    "HEAVY": ("XML", [["x"]]),
    "IX$A Ñ": ("ID", [["1"], ["2"]]),
}
FIRST_RUN_OUTCOMES = {
    "123": "EXITOSO",
    "BIG": "MASIVA",
    "EMPTY": "VACIA",
    "HEAVY": "SIN_COLUMNAS",
    "IX$A Ñ": "EXITOSO",
    "GONE": "ERROR",
}


def run(spark, output, schema=None, name="normal", **options):
    schema = schema or make_source_schema(spark, TABLES, {"123": "ID"})
    run_log = run_inventory(
        schema,
        make_catalog(spark, *FIRST_RUN_OUTCOMES, name=name),
        output,
        name,
        tiers=TIERS,
        **options,
    )
    return as_dict(run_log, "tabla", "resultado")


def read_current_report(spark, output, name="normal"):
    return MasterReport.current(spark, f"{output}/{name}/{master_report.REPORT_FOLDER}")


def with_unreadable_rows(spark, *tables, contents=TABLES):
    schema = make_source_schema(spark, contents)
    cells = F.when(F.col("tabla").isin(*tables), F.raise_error("bad block")).otherwise(
        F.col("cells")
    )
    schema.rows = schema.rows.withColumn("cells", cells)
    return schema


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("run"))
    assert run(spark, output) == FIRST_RUN_OUTCOMES
    return output


def test_writes_all_four_inventory_parts(spark, finished):
    inventories = Inventories(spark, finished)
    assert as_dict(inventories.summaries(), "tabla", "indice_calidad") == {
        "123": "25.00%",
        "IX$A Ñ": "100.00%",
    }
    assert collect_sorted_values(
        inventories.column_details().filter("tabla = '123'"), "columna"
    ) == ["FOTO", "ID", "NAME"]
    assert collect_sorted_values(
        inventories.clean_rows().filter("tabla = '123'"), "cells"
    ) == [["1", "a", None]]
    assert as_dict(inventories.dirty_rows(), "row_id", "rejection_reason") == {
        2: "CARACTER_CORRUPTO_EN_NAME | ",
        3: "DUPLICADO_EN_PK_ID | ",
        4: "DUPLICADO_EN_PK_ID | ",
    }
    assert as_dict(inventories.notices(), "tabla", "parte") == {"IX$A Ñ": "DIRTY"}


def test_column_after_heavy_column_is_validated_at_correct_index(spark):
    schema = make_source_schema(spark, {"T": ("XML NAME", [["?", "a"], ["b", "?"]])})
    classified = classify_rows(
        schema.rows, build_schema_rules(schema, make_catalog(spark, "T"))
    )
    assert as_dict(classified, "rejection_reason", "cells") == {
        "": ["a"],
        "CARACTER_CORRUPTO_EN_NAME | ": ["?"],
    }


def test_sheets_use_source_column_names(spark, finished):
    inventories = Inventories(spark, finished)
    assert inventories.sheets("123")["CLEAN"].first().asDict() == {
        "ID": "1",
        "NAME": "a",
        "FOTO": None,
    }
    assert inventories.sheets("IX$A Ñ")["DIRTY"].columns == ["INFO"]
    with pytest.raises(KeyError):
        inventories.sheets("BIG")


def test_rerun_skips_existing_inventories_and_keeps_report_complete(spark, finished):
    mtimes_before = get_file_mtimes(Inventories(spark, finished).commits.root)
    assert run(spark, finished) == FIRST_RUN_OUTCOMES | {
        "123": "SKIP",
        "IX$A Ñ": "SKIP",
    }
    assert get_file_mtimes(Inventories(spark, finished).commits.root) == mtimes_before

    report = read_current_report(spark, finished)
    assert report.part_names() == list(master_report.PARTS)
    assert collect_sorted_values(report.general_inventory(), "tabla") == [
        "123",
        "IX$A Ñ",
    ]
    assert as_dict(report.part("DETALLE_CONSTRAINTS"), "TABLA", "PK")["123"] == "ID"
    assert (
        as_dict(
            report.part("RESUMEN_INTEGRIDAD"), "TIPO_RESTRICCION", "TOTAL_ENCONTRADAS"
        )["PRIMARY KEY (PK)"]
        == 1
    )
    assert [
        as_dict(report.part(name), "nombre", "registros")
        for name in master_report.SIZE_LISTS.values()
    ] == [
        {"EMPTY": 0},
        {"BIG": 6},
        {"HEAVY": 1, "IX$A Ñ": 2},
    ]


def test_uncommitted_wave_is_reprocessed(spark, output):
    run(spark, output, rows_per_wave=4)
    undo_last_commit(Inventories(spark, output).commits.root)
    assert run(spark, output) == FIRST_RUN_OUTCOMES | {"123": "SKIP"}
    assert collect_sorted_values(Inventories(spark, output).clean_rows(), "row_id") == [
        1,
        12,
        13,
    ]


def test_table_failure_is_logged_and_other_tables_are_processed(spark, output):
    assert run(
        spark, output, with_unreadable_rows(spark, "123")
    ) == FIRST_RUN_OUTCOMES | {"123": "ERROR"}
    assert collect_sorted_values(Inventories(spark, output).summaries(), "tabla") == [
        "IX$A Ñ"
    ]
    assert (
        read_run_log(spark, output)
        .filter(F.col("line_text").rlike("ERROR en tabla 123: .*bad block"))
        .count()
        == 1
    )


def test_run_tolerates_many_table_failures(spark, output):
    failing_tables = [f"T{i:02d}" for i in range(25)]
    contents = {name: ("ID", [["1"]]) for name in [*failing_tables, "T12 SOUND"]}
    schema = with_unreadable_rows(spark, *failing_tables, contents=contents)
    run_log = run_inventory(
        schema,
        make_catalog(spark, *contents, name="masivas"),
        output,
        "masivas",
        rows_per_wave=2,
    )
    assert as_dict(run_log, "tabla", "resultado") == dict.fromkeys(
        failing_tables, "ERROR"
    ) | {"T12 SOUND": "EXITOSO"}
    assert run_log.filter(F.col("error").contains("bad block")).count() == 25
    assert collect_sorted_values(
        read_current_report(spark, output, "masivas").general_inventory(), "tabla"
    ) == ["T12 SOUND"]


@pytest.mark.parametrize(
    ("landed", "changes"),
    [
        (None, {"IX$A Ñ": "ERROR", "EMPTY": "ERROR"}),
        ([("IX$A Ñ", 2), ("BIG", 7)], {"IX$A Ñ": "ERROR", "BIG": "ERROR"}),
    ],
)
def test_truncated_file_is_logged_and_tables_are_not_undercounted(
    spark, tmp_path, output, landed, changes
):
    schema = make_source_schema(spark, TABLES, {"123": "ID"})
    source_dir = tmp_path / "source rows"
    df = schema.rows.withColumnRenamed("tabla", "table_name")
    in_corrupt_file = F.col("table_name") == "IX$A Ñ"
    df.filter(in_corrupt_file).write.parquet(str(source_dir))
    (corrupt_file,) = source_dir.glob("*.parquet")
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:100])
    df.filter(~in_corrupt_file).repartition(2).write.parquet(str(source_dir), "append")
    schema.rows = (
        spark.read.schema(df.schema)
        .parquet(str(source_dir))
        .withColumnRenamed("table_name", "tabla")
    )
    schema.landing_log = landed and make_df(
        spark, "tabla string, filas_extraidas bigint", landed
    ).withColumns(
        {
            "filas_origen": F.col("filas_extraidas"),
            "nulos": F.lit(None).cast("array<bigint>"),
        }
    )

    assert run(spark, output, schema) == FIRST_RUN_OUTCOMES | changes | {
        corrupt_file.as_uri(): "ERROR"
    }
    report = read_current_report(spark, output)
    assert collect_sorted_values(report.general_inventory(), "tabla") == ["123"]
    assert "IX$A Ñ" not in collect_sorted_values(report.part("TABLAS_VACIAS"), "nombre")


def test_rejects_catalog_with_different_owner(spark, output):
    entries = make_catalog(spark, "123").withColumn("esquema_origen", F.lit("OTRO"))
    with pytest.raises(ValueError, match="OTRO and TIENDA"):
        run_inventory(make_source_schema(spark, TABLES), entries, output)


def test_skips_table_with_existing_workbook_even_if_unreadable(spark, output):
    workbook = ("INVENTARIO_123.xlsx", "normal", "2026-01-01T00:00:00", None, None)
    existing_files = make_df(spark, DECLARED_SCHEMAS["inventory_files"], [workbook])
    assert run(spark, output, earlier_files=existing_files) == FIRST_RUN_OUTCOMES | {
        "123": "SKIP"
    }
    report = read_current_report(spark, output)
    assert collect_sorted_values(
        report.part(master_report.UNREADABLE_NOTE), "file_name"
    ) == ["INVENTARIO_123.xlsx"]
    assert "123" in collect_sorted_values(report.part("DETALLE_CONSTRAINTS"), "TABLA")


def test_massive_run_has_no_size_limit_and_writes_no_rows(spark, output):
    assert run(spark, output, name="masivas") == FIRST_RUN_OUTCOMES | {
        "BIG": "EXITOSO",
        "HEAVY": "EXITOSO",
    }
    assert [path.name for path in Path(output).iterdir()] == ["masivas"]
    assert not list(Path(output).rglob("FILAS"))
    types = read_current_report(spark, output, "masivas").part(
        master_report.TYPE_CATALOG
    )
    assert collect_sorted_values(types, "TIPO_ORACLE") == ["BLOB", "NUMBER", "VARCHAR2"]


def test_waves_partition_rows_evenly_in_single_scan(spark):
    df = materialize(
        spark.range(3000).select(
            "id", F.format_string("T%03d", F.col("id") % 300).alias("tabla")
        )
    )
    row_counts = df.groupBy("tabla").agg(F.count("*").alias("filas"))
    df, read_counter = with_read_counter(df, "id")
    ids_by_wave = [
        collect_sorted_values(wave_df, "id")
        for wave_df in Waves(row_counts, F.col("tabla"), 3000, 250).staged(df)
    ]
    assert list(map(len, ids_by_wave)) == [250] * 12 and sorted(
        sum(ids_by_wave, [])
    ) == list(range(3000))
    assert read_counter.value == 3000


def test_normal_table_cells_are_shuffled_once_without_broadcast(
    spark, small, without_broadcast
):
    schema = legacy_schema(spark, small)
    classified = classify_rows(
        schema.rows, build_schema_rules(schema, catalog_entries(spark, small, "normal"))
    )
    (plan_path,) = paths_to_scans(classified, "table_name", "cells")
    assert plan_path.count("Exchange") == 1 and "Window" in plan_path


def test_rows_are_filtered_by_catalog_before_explode(
    spark, small, tmp_path, output, monkeypatch
):
    for table_path in Path(small).glob("[ds]*.parquet"):
        (tmp_path / table_path.name).symlink_to(table_path)
    unknown_entries = spark.range(3000).selectExpr(
        "-id", "'X' || id", "if(id < 1500, 'normal', 'masivas')"
    )
    entries = catalog_entries(spark, small).unionByName(
        unknown_entries.toDF("entry_id", "tabla", "catalog_name"), True
    )
    entries.write.parquet(str(tmp_path / "catalog_entries.parquet"))
    analyses = (profiles.massive_column_detail, profiles.schema_column_profile)
    profile_dfs = [analysis(spark, str(tmp_path)) for analysis in analyses]

    tables = {f"T{i}": ("ID", [["1"]]) for i in range(1200)}
    schema = make_source_schema(spark, tables)
    schema.rows = materialize(schema.rows)
    monkeypatch.setattr(
        inventory_run, "write_and_read", write_spy := Mock(wraps=write_and_read)
    )
    run_log = run_inventory(
        schema,
        make_catalog(spark, *list(tables)[100:], name="masivas"),
        output,
        "masivas",
    )
    assert run_log.filter("resultado = 'EXITOSO'").count() == 1100

    for detail_df in [*profile_dfs, write_spy.call_args.args[0]]:
        (plan_path,) = paths_to_scans(detail_df, "cells")
        assert (
            plan_path.index("BroadcastHashJoin")
            < plan_path.index("Generate")
            < plan_path.index("Exchange")
        )
