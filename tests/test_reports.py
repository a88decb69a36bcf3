"""Tests for master report consolidation and recovery."""

from datetime import datetime
from pathlib import Path

import pytest

from tamiz.plans import master_report
from tamiz.plans.master_report import MasterReport, consolidate
from tamiz.plans.recovery import RECOVERED_FOLDER, recover_report
from tamiz.sources.tables import DECLARED_SCHEMAS
from tests.building import (
    as_dict,
    make_catalog,
    get_file_mtimes,
    make_df,
    make_source_schema,
    collect_sorted_values,
)

CUTOFF = datetime(2026, 2, 1)


@pytest.fixture
def files(spark):
    rows = [
        (
            "INVENTARIO_OLD.xlsx",
            "normal",
            "2026-01-31T23:59:59",
            {"tabla": "OLD"},
            [{"tipo_oracle_pandas": "int64"}],
        ),
        (
            "INVENTARIO_TORN.xlsx",
            "normal",
            "2026-01-01T00:00:00",
            None,
            [{"tipo_oracle": "DATE"}],
        ),
        (
            "INVENTARIO_NEW.xlsx",
            "normal",
            "2026-02-01T00:00:00",
            {"tabla": "NEW"},
            [{"tipo_oracle": "CLOB"}],
        ),
        (
            "~$INVENTARIO_OLD.xlsx",
            "normal",
            "2026-01-01T00:00:00",
            {"tabla": "LOCK"},
            None,
        ),
    ]
    return make_df(spark, DECLARED_SCHEMAS["inventory_files"], rows)


@pytest.fixture
def lines(spark):
    return make_df(
        spark,
        DECLARED_SCHEMAS["run_log"],
        [("a", 1, "PROCESANDO 1/2: A"), ("a", 2, "STATUS: TABLA VACIA")],
    )


def test_report_replaces_previous_version_for_same_catalog_only(spark, files, output):
    schema = make_source_schema(spark, {"OLD": ("ID", [])})
    entries = make_catalog(spark, "OLD")
    first_report = consolidate(schema, entries, files, "normal", output)
    assert collect_sorted_values(
        first_report.part(master_report.UNREADABLE_NOTE), "file_name"
    ) == ["INVENTARIO_TORN.xlsx"]
    row_counts = as_dict(
        first_report.part(master_report.CONTENTS_NOTE), "parte", "filas"
    )
    assert row_counts == {
        name: first_report.part(name).count() for name in master_report.PARTS
    }

    consolidate(schema, entries, files.limit(0), "normal", output)
    massive_report = consolidate(schema, entries, files, "masivas", output)
    current_report = MasterReport.current(
        spark, f"{output}/normal/{master_report.REPORT_FOLDER}"
    )
    assert current_report.part_names() == list(master_report.PARTS[1:])
    assert massive_report.part_names() == [
        master_report.TYPE_CATALOG,
        *master_report.SIZE_LISTS.values(),
    ]
    assert massive_report.part("TABLAS_MASIVAS").columns == ["nombre", "registros"]


def test_recovery_writes_separate_report_and_lists_excluded_files(
    spark, files, lines, output
):
    original_report = consolidate(
        make_source_schema(spark, {}), make_catalog(spark), files, "normal", output
    )
    mtimes_before = get_file_mtimes(original_report.path)
    recover_report(lines, files, CUTOFF, output)

    recovered_report = MasterReport.current(
        spark, f"{output}/normal/{RECOVERED_FOLDER}"
    )
    assert as_dict(
        recovered_report.part(master_report.CONTENTS_NOTE), "parte", "filas"
    ) == {
        "INVENTARIO_GENERAL": 1,
        "CATALOGO_TIPOS_DATOS": 2,
        "TABLAS_VACIAS": 1,
        "TABLAS_MASIVAS": 0,
        "TABLAS_POCOS_REGISTROS": 0,
    }
    assert collect_sorted_values(
        recovered_report.part(master_report.EXCLUDED_NOTE), "file_name"
    ) == ["INVENTARIO_NEW.xlsx"]
    assert get_file_mtimes(original_report.path) == mtimes_before


def test_recovery_writes_nothing_without_logs_or_inventories(files, lines, output):
    recover_report(lines.limit(0), files, CUTOFF, output)
    recover_report(lines, files, datetime(2020, 1, 1), output)
    assert not Path(output).exists()
