"""Tests for the CLI and scratch directory cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tamiz.cli import main
from tamiz.plans.catalogs import StoredCatalog
from tamiz.plans.inventory_run import Inventories
from tamiz.queries.estate import legacy_schema
from tamiz.runtime.scratch import (
    IterationScratch,
    discarding_steps,
    materialize,
    shared_folder,
)
from tests.building import get_file_mtimes, collect_sorted_values


def test_end_to_end_from_table_listing_to_csv_export(
    spark, small, tmp_path, output, capsys
):
    listing_path = tmp_path / "tables.txt"
    catalogs_dir = str(tmp_path / "catalogs")
    table = (
        legacy_schema(spark, small)
        .rows.groupBy("tabla")
        .count()
        .orderBy("count", ascending=False)
        .first()
        .tabla
    )
    listing_path.write_text(
        f"TABLE_NAME\n-----\n{table} | the largest\n", encoding="utf-8"
    )
    main(
        [
            "build-catalog",
            "--listing",
            str(listing_path),
            "--owner",
            "LEGADO",
            "--output",
            catalogs_dir,
        ]
    )
    main(
        [
            "inventory",
            "--data",
            small,
            "--owner",
            "LEGADO",
            "--catalogs",
            catalogs_dir,
            "--output",
            output,
        ]
    )
    assert "EXITOSO" in capsys.readouterr().out
    assert collect_sorted_values(Inventories(spark, output).summaries(), "tabla") == [
        table
    ]

    main(["adopt-massive", "--audit", output, "--output", catalogs_dir])
    main(["export-report", "--audit", output, "--output", str(tmp_path / "csv")])
    main(
        [
            "export-inventory",
            "--audit",
            output,
            "--table",
            table,
            "--output",
            str(tmp_path / "csv"),
        ]
    )
    assert {"INVENTARIO_GENERAL", "CLEAN", "DIRTY"} < {
        path.parent.name for path in tmp_path.rglob("*.csv")
    }


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        ("report --owner LEGADO --catalog masivas", "TABLAS_VACIAS"),
        (
            "audit-table --table vacancies --key id_puesto --mandatory titulo",
            "indice_calidad",
        ),
        ("audit-lake --tables region nation", "EXITOSO"),
        ("export-csv --table nation --separator ; --rows-per-file 10", "fragmento=3"),
    ],
)
def test_commands_print_results(spark, small, output, capsys, arguments, shown):
    main([*arguments.split(), "--data", small, "--output", output])
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "text", "shown"),
    [
        ("refresh-catalog --listing {file}", "A | new", "NUEVA"),
        ("ingest-logs --logs {file}", "2026-03-01 10:00:00,000 [WARNING] x", "WARNING"),
        (
            "recover --logs {file} --data {data} --cutoff 2030-01-01",
            "TABLA MASIVA: A (2 reg)",
            "TABLAS_MASIVAS",
        ),
    ],
)
def test_commands_read_text_files(
    spark, small, tmp_path, output, capsys, arguments, text, shown
):
    input_path = tmp_path / "input.txt"
    input_path.write_text(text, encoding="utf-8")
    main(
        [
            *(arg.format(file=input_path, data=small) for arg in arguments.split()),
            "--output",
            output,
        ]
    )
    assert shown in capsys.readouterr().out


def test_inventory_uses_catalog_owner_and_rejects_mismatch(
    spark, small, tmp_path, output, capsys
):
    pytest.importorskip("yaml")
    yaml_path = tmp_path / "catalog.yaml"
    catalogs_dir = str(tmp_path / "catalogs")
    yaml_path.write_text(
        "esquema_origen: EMPLEO\ntablas:\n  VACANCIES:\n", encoding="utf-8"
    )
    main(["import-catalog", "--yaml", str(yaml_path), "--output", catalogs_dir])
    assert collect_sorted_values(
        StoredCatalog(spark, catalogs_dir, "").read(), "esquema_origen"
    ) == ["EMPLEO"]
    inventory_args = [
        "inventory",
        "--data",
        small,
        "--catalogs",
        catalogs_dir,
        "--output",
        output,
    ]
    main(inventory_args)
    assert "VACIA" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="EMPLEO and LEGADO"):
        main([*inventory_args, "--owner", "LEGADO"])


def test_analysis_can_be_listed_and_saved(spark, small, output, capsys):
    main(["list"])
    assert "size_tiers" in capsys.readouterr().out
    main(
        [
            "query",
            "--name",
            "size_tiers",
            "--data",
            small,
            "--save",
            output,
            "--format",
            "csv",
        ]
    )
    assert (
        next(Path(output).glob("*.csv"))
        .read_text(encoding="utf-8")
        .startswith("nombre,registros")
    )


def test_analysis_writes_to_store_in_directory(spark, small, output):
    main(["query", "--name", "target_ddl", "--data", small, "--store-in", output])
    assert list(Path(output).glob("*/script.sql/*.txt"))


def test_discarding_steps_deletes_only_data_materialized_in_block(spark):
    retained_df = materialize(spark.range(2))
    mtimes_before = get_file_mtimes(shared_folder(spark))
    with discarding_steps(spark):
        assert materialize(spark.range(3)).count() == 3
    assert get_file_mtimes(shared_folder(spark)) == mtimes_before
    assert retained_df.count() == 2


def test_iteration_scratch_retains_only_last_iteration(spark):
    scratch = IterationScratch(spark)
    files = [materialize(spark.range(1)).inputFiles()[0]]
    for _ in range(3):
        with scratch.next():
            files.append(materialize(spark.range(1)).inputFiles()[0])
    assert [Path(file.removeprefix("file://")).exists() for file in files] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
