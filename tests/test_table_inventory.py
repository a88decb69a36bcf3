"""Tests for inventories of typed tables. The corrupt text is synthetic."""

from tamiz.functions.figures import SizeTiers
from tamiz.operators.row_rules import TableRules
from tamiz.operators.table_profile import count_nulls
from tamiz.plans.table_inventory import audit_table, read_inventory, run_lake_inventory
from tamiz.queries.profiles import column_profile
from tamiz.sources.tables import read_table
from tests.building import as_dict, with_read_counter, get_file_mtimes, make_df
from tests.comparing import assert_same_rows


def test_each_row_is_written_to_exactly_one_part(spark, small, output):
    applicants = read_table(spark, small, "applicants")
    summary = audit_table(applicants, "T", output, TableRules(["id_persona"])).first()
    parts = read_inventory(spark, output, "T")
    assert (parts["CLEAN"].count(), parts["DIRTY"].count()) == (
        summary.filas_limpias,
        summary.filas_con_error,
    )
    stored_ids = (
        parts["CLEAN"].select("id_persona").union(parts["DIRTY"].select("id_persona"))
    )
    assert_same_rows(stored_ids.collect(), applicants.select("id_persona").collect())
    assert parts["DIRTY"].columns == [*parts["CLEAN"].columns, "rejection_reason"]
    assert_same_rows(
        parts["DETALLE_COLUMNAS"].collect(), column_profile(spark, small).collect()
    )


def test_all_edge_case_rows_are_written_and_profiled(spark, awkward, output):
    applicants = read_table(spark, awkward, "applicants")
    audit_table(applicants, "T", output, TableRules(["id_persona"]))
    parts = read_inventory(spark, output, "T")
    assert_same_rows(
        parts["DIRTY"].select("id_persona").collect(),
        applicants.select("id_persona").collect(),
    )
    assert_same_rows(
        parts["DETALLE_COLUMNAS"].collect(), column_profile(spark, awkward).collect()
    )


def test_empty_part_contains_notice_row(spark, output):
    audit_table(make_df(spark, "id int", [(1,)]), "SOUND", output, TableRules())
    audit_table(make_df(spark, "name string", [("?",)]), "BROKEN", output, TableRules())
    valid_parts = read_inventory(spark, output, "SOUND")
    invalid_parts = read_inventory(spark, output, "BROKEN")
    assert valid_parts["DIRTY"].columns == invalid_parts["CLEAN"].columns == ["INFO"]
    assert valid_parts["DIRTY"].count() == invalid_parts["CLEAN"].count() == 1
    assert (valid_parts["CLEAN"].columns, invalid_parts["DIRTY"].columns) == (
        ["id"],
        ["name", "rejection_reason"],
    )


def test_clean_and_dirty_parts_are_written_in_single_pass(spark, output):
    df, read_counter = with_read_counter(
        spark.range(100).selectExpr("id % 90 AS id", "id AS parte"), "parte"
    )
    assert (
        audit_table(df, "T", output, TableRules(["id"])).first().filas_con_error == 20
    )
    assert read_counter.value == 100
    assert (
        read_inventory(spark, output, "T")["CLEAN"].filter("parte = id").count() == 80
    )


def test_lake_run_routes_by_size_logs_failures_and_skips_completed_tables(
    spark, output
):
    rows_by_table = {
        "small": [(1, 0.5), (1, 1.5)],
        "huge": [(n, float("nan")) for n in range(4)],
        "empty": [],
    }

    def load_table(name):
        return (
            make_df(spark, "id int, score double", rows_by_table[name])
            if name in rows_by_table
            else spark.table(name)
        )

    def run():
        return run_lake_inventory(
            spark,
            load_table,
            ["missing", *rows_by_table],
            output,
            tiers=SizeTiers(3, 3),
        )

    first_run = run()
    outcomes = {
        "missing": "ERROR",
        "small": "EXITOSO",
        "huge": "EXITOSO",
        "empty": "VACIA",
    }
    assert as_dict(first_run, "tabla", "resultado") == outcomes
    huge_summary = first_run.filter("tabla = 'huge'").first()
    assert (
        huge_summary.nivel,
        huge_summary.columnas_muertas,
        huge_summary.filas_con_error,
    ) == ("MASIVA", 0, None)
    assert set(read_inventory(spark, output, "huge")) == {
        "ANALISIS_TECNICO",
        "DETALLE_COLUMNAS",
    }

    mtimes_before = get_file_mtimes(f"{output}/INVENTARIO_small")
    second_run = run()
    assert as_dict(second_run, "tabla", "resultado") == outcomes | {
        "small": "SKIP",
        "huge": "SKIP",
    }
    assert_same_rows(
        second_run.drop("resultado").collect(), first_run.drop("resultado").collect()
    )
    assert get_file_mtimes(f"{output}/INVENTARIO_small") == mtimes_before


def test_null_counts_are_independent_of_columns_per_scan(spark, awkward):
    vacancies = read_table(spark, awkward, "vacancies")
    assert_same_rows(
        count_nulls(vacancies, columns_per_scan=4).collect(),
        count_nulls(vacancies).collect(),
    )
