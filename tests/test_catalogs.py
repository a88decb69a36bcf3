"""Tests for building, refreshing and importing stored catalogs."""

from pathlib import Path

import pytest

from tamiz.plans.catalogs import (
    StoredCatalog,
    register_massive_tables,
    build_catalog,
    refresh_catalog,
)
from tamiz.sources.catalog_file import read_yaml_catalog
from tamiz.sources.tables import DECLARED_SCHEMAS
from tests.building import OWNER, make_catalog, get_file_mtimes, make_df


def table_lists(spark, **lists):
    lines = [(name, text) for name, texts in lists.items() for text in texts]
    return make_df(
        spark,
        DECLARED_SCHEMAS["table_lists"],
        [(i, *line) for i, line in enumerate(lines)],
    )


def read_catalog_rows(catalog):
    return [
        tuple(row)
        for row in catalog.read()
        .drop("catalog_name", "esquema_origen")
        .orderBy("entry_id")
        .collect()
    ]


def test_build_writes_nothing_without_table_listing(spark, output):
    assert build_catalog(
        table_lists(spark, sensibles=["A"]), StoredCatalog(spark, output, OWNER)
    ).isEmpty()
    assert not Path(output).exists()


def test_build_logs_table_counts(spark, output, caplog):
    with caplog.at_level("INFO", "tamiz"):
        build_catalog(
            table_lists(spark, tablas=["B", "A", "B"], sensibles=["A"]),
            StoredCatalog(spark, output, OWNER),
        )
    assert "2 tables, 1 of them sensitive" in caplog.text


def test_refresh_preserves_manual_edits_and_is_idempotent(spark, output):
    catalog = StoredCatalog(spark, output, OWNER)
    catalog.replace(
        make_df(
            spark,
            DECLARED_SCHEMAS["catalog_entries"],
            [(7, "x", "M", "mine", "MONGODB", None, ["ID"])],
        )
    )
    listing_df = table_lists(
        spark, tablas=["Z", "M", "A"], relaciones=["M", "A"], sensibles=["M"]
    )
    refresh_catalog(listing_df, catalog)
    assert read_catalog_rows(catalog) == [
        (7, "M", "mine", "MONGODB", True, ["ID"]),
        (8, "Z", "Inventario tecnico de la tabla Z", "MONGODB", False, None),
        (9, "A", "Inventario tecnico de la tabla A", "POSTGRESQL", False, None),
    ]
    mtimes_before = get_file_mtimes(output)
    refresh_catalog(listing_df, catalog)
    assert get_file_mtimes(output) == mtimes_before


def test_register_massive_tables_is_idempotent(spark, output):
    massive_catalog = StoredCatalog(spark, output, OWNER, "masivas")
    massive_catalog.replace(make_catalog(spark, "OLD", name="masivas"))
    warnings = [
        ("log", i, f"TABLA MASIVA: {name} (2000000 reg)")
        for i, name in enumerate(["OLD", "B", "A"])
    ]
    log_df = make_df(spark, DECLARED_SCHEMAS["run_log"], warnings)
    register_massive_tables(log_df, make_catalog(spark, "B"), massive_catalog)
    assert read_catalog_rows(massive_catalog) == [
        (1, "OLD", None, "MONGODB", False, None),
        (2, "A", "Inventario tecnico de la tabla A", None, None, None),
        (3, "B", "Inventario tecnico de la tabla B", "MONGODB", False, None),
    ]
    mtimes_before = get_file_mtimes(output)
    assert (
        register_massive_tables(log_df, make_catalog(spark, "B"), massive_catalog)
        .filter("NOT ya_listada")
        .isEmpty()
    )
    assert get_file_mtimes(output) == mtimes_before


def test_yaml_catalog_preserves_entry_order(spark, tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "catalog.yaml"
    path.write_text(
        "tablas:\n  Z$1:\n    sensible: true\n    not_null: [ID]\n  123:\n",
        encoding="utf-8",
    )
    entries_df = read_yaml_catalog(spark, str(path), "normal").select(
        "entry_id", "tabla", "sensible", "not_null"
    )
    assert [tuple(row) for row in entries_df.collect()] == [
        (1, "Z$1", True, ["ID"]),
        (2, "123", None, None),
    ]
