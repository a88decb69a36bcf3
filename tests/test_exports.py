"""Tests for exports. Files intended for external tools are read back without Spark."""

import csv
import hashlib
import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tamiz.operators import joins
from tamiz.operators.sanitize import clean_text
from tamiz.operators.targets import (
    create_table_statements,
    prepare_document_fields,
    prepare_relational_rows,
)
from tamiz.plans.paged_extract import PagedExtract
from tamiz.queries.extracts import csv_export
from tamiz.runtime.scratch import materialize, materialize_by
from tamiz.sinks.commits import CommitFolder
from tamiz.sinks.csv_chunks import CsvExport, ExportMismatch, export_csv
from tamiz.sinks.documents import export_documents, read_documents
from tamiz.sinks.load_files import export_load_files, read_load_files, read_quarantine
from tamiz.sinks.shards import new_export
from tamiz.sources.checksums import file_checksums
from tamiz.sources.tables import read_table
from tests.building import (
    make_catalog,
    with_read_counter,
    get_file_mtimes,
    make_df,
    explain_plan,
    settings,
    make_source_schema,
    undo_last_commit,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows


def read_matching_files(directory, pattern):
    return "".join(
        path.read_text(encoding="utf-8")
        for path in sorted(Path(directory).rglob(pattern))
    )


def test_csv_files_match_manifest(spark, awkward, output):
    df = (
        read_table(spark, awkward, "applications")
        .select("estado", "canal", "comentario")
        .repartition(5)
    )
    export = export_csv(df, output, separator="|", rows_per_file=40)
    manifest = export.manifest().orderBy("fragmento").collect()
    assert [(row.fragmento, row.filas, row.columnas) for row in manifest] == [
        (1, 40, 3),
        (2, 40, 3),
        (3, 40, 3),
        (4, 30, 3),
    ]
    records = []
    for entry in manifest:
        path = Path(export.path, "datos", entry.archivo)
        assert hashlib.sha256(path.read_bytes()).hexdigest() == entry.sha256
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, delimiter="|")
        assert (header, len(rows)) == (df.columns, entry.filas)
        records += rows
    assert_same_rows(records, clean_text(df).fillna("").collect())


def test_applications_export_writes_5000_rows_per_file(spark, medium):
    total_rows = read_table(spark, medium, "applications").count()
    row_counts = [
        row.filas for row in csv_export(spark, medium).orderBy("fragmento").collect()
    ]
    assert row_counts == [
        min(5000, total_rows - start) for start in range(0, total_rows, 5000)
    ]


@pytest.mark.parametrize("damage", ["changed", "missing", "unlisted"])
def test_verify_detects_manifest_mismatch(spark, output, damage):
    df = spark.range(4).withColumn("name", F.lit("x"))
    export_csv(df, output, rows_per_file=2)
    export = CsvExport.latest(spark, output, df.schema)
    path = next(Path(export.path).rglob("*.csv"))
    path.with_name(f".{path.name}.crc").unlink()
    if damage == "missing":
        path.unlink()
    else:
        target = path if damage == "changed" else path.with_name("extra.csv")
        target.write_bytes(path.read_bytes().replace(b"x", b"y"))
    with pytest.raises(ExportMismatch):
        export.verify()


def test_checksums_cover_all_bytes_across_splits_and_batches(spark, tmp_path):
    # Synthetic test data, including the invalid UTF-8.
    contents = {
        "long": b"".join(b"%d;a\n" % i for i in range(50_000)),
        "line_ends": b"\n\na\r\nb\r\r\n\n",
        "unfinished": b"a\nb",
        "broken": b"\xff\x00\xc3\n\xc3",
    }
    for name, content in (contents | {"marked": "a\n".encode("utf-8-sig")}).items():
        (tmp_path / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        checksums = {
            Path(row.path).name: row.sha256
            for row in file_checksums(spark, str(tmp_path)).collect()
        }
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4k"
    assert checksums == {
        name: hashlib.sha256(content).hexdigest() for name, content in contents.items()
    } | {"marked": None}


def test_single_column_csv_preserves_null_rows(spark, output):
    df = make_df(spark, "name string", [("a",), (None,), ("",), (" ",)])
    assert_same_rows(export_csv(df, output).rows().collect(), df.collect())


def test_csv_export_rejects_binary_columns(spark, output):
    with pytest.raises(ValueError, match="logo"):
        export_csv(make_df(spark, "logo binary", []), output)


def test_rerun_replaces_documents(spark, output):
    schema = make_source_schema(
        spark,
        {
            "A": ("Z FOTO:BLOB B", [["1", "FF", None], ["2", "FF", ""]]),
            "B/1": ("X", [["x"]]),
        },
    )
    fields_df = prepare_document_fields(schema, make_catalog(spark, "A", "B/1"))
    export_documents(fields_df, output)
    documents = sorted(
        map(json.loads, read_matching_files(output, "*.json").splitlines()),
        key=lambda document: document["_id"],
    )
    assert [document["documento"] for document in documents] == [
        {"Z": "1"},
        {"Z": "2", "B": ""},
        {"X": "x"},
    ]
    export_documents(fields_df, output)
    assert collect_sorted_values(read_documents(spark, output), "_id") == [1, 2, 3]
    assert collect_sorted_values(read_documents(spark, output, "B/1"), "_id") == [3]


def test_rerun_replaces_load_files_and_quarantine(spark, output):
    schema = make_source_schema(
        spark,
        {"A": ("N:NUMBER T", [["1", ""], ["2"], ["x", "y"]]), "B/1": ("X", [["x"]])},
    )
    validated_df = prepare_relational_rows(
        schema,
        make_catalog(spark, "A", "B/1").withColumn(
            "destino_sugerido", F.lit("POSTGRESQL")
        ),
    )
    export_load_files(validated_df, output)
    records = sorted(
        map(json.loads, read_matching_files(output, "*.json").splitlines()),
        key=lambda record: record["row_id"],
    )
    assert [record["valores"] for record in records] == [["1", ""], ["2", None], ["x"]]
    export_load_files(validated_df, output)
    assert collect_sorted_values(read_load_files(spark, output, "A"), "row_id") == [
        1,
        2,
    ]
    assert_same_rows(
        read_quarantine(spark, output).collect(), [(3, "A", "TIPO", "N", ["x", "y"])]
    )


def create_postgres_target_catalog(spark, *tables):
    return make_catalog(spark, *tables).withColumn(
        "destino_sugerido", F.lit("POSTGRESQL")
    )


def test_load_files_and_quarantine_share_single_source_scan(
    spark, output, any_broadcast
):
    skewed_rows = [[str(i)] for i in range(200)] + [["7"], ["x"]]
    tables = {
        "HOT": ("ID:NUMBER", skewed_rows),
        "FEW": ("ID", [["1"], ["1"], ["2"], [None]]),
    }
    schema = make_source_schema(spark, tables, {"HOT": "ID", "FEW": "ID"})
    schema.rows, read_counter = with_read_counter(materialize(schema.rows), "cells")
    export_load_files(
        prepare_relational_rows(schema, create_postgres_target_catalog(spark, *tables)),
        output,
    )
    assert read_counter.value == 206
    assert collect_sorted_values(read_quarantine(spark, output), "row_id") == [
        8,
        201,
        202,
        203,
        204,
        206,
    ]
    assert read_load_files(spark, output).count() == 200


def test_type_checks_do_not_repeat_text_cleaning(spark, without_broadcast, monkeypatch):
    monkeypatch.setattr(
        joins, "materialize_by", materialize_spy := Mock(wraps=materialize_by)
    )
    prepare_relational_rows(
        make_source_schema(spark, {"A": ("ID:NUMBER", [["1"]])}, {"A": "ID"}),
        create_postgres_target_catalog(spark, "A"),
    )
    (type_check_line,) = [
        line
        for line in explain_plan(materialize_spy.call_args.args[0]).splitlines()
        if "TIPO" in line
    ]
    assert "regexp_replace" not in type_check_line


def test_edge_case_validation_matches_for_skewed_and_small_tables(spark, any_broadcast):
    # The control character is synthetic test data.
    edge_case_rows = [None, [], [None, "a"], ["", "a"], ["\x01", "b"], ["k"]]
    valid_rows = [[str(i), "z"] for i in range(400)]
    tables = {
        "HOT": ("ID T", edge_case_rows + valid_rows),
        "FEW": ("ID T", edge_case_rows),
        "KEYLESS": ("T", [None, [""], [""]]),
    }
    schema = make_source_schema(
        spark,
        tables | {None: ("T", [["x"]]), "EMPTY": ("T", [])},
        {"HOT": "ID", "FEW": "ID"},
    )
    schema.rows = schema.rows.union(schema.rows.filter(F.get("cells", 0) == "k"))
    rejections = [
        *[("NULO", "ID", cells) for cells in ([None, None], [None, None], [None, "a"])],
        *[
            ("DUPLICADO", None, cells)
            for cells in (["", "a"], ["", "b"], ["k", None], ["k", None])
        ],
    ]
    expected = [
        (table, *rejection) for table in ("HOT", "FEW") for rejection in rejections
    ]
    expected += [("HOT", None, None, cells) for cells in valid_rows]
    expected += [("KEYLESS", None, None, [text]) for text in (None, "", "")]
    validated_df = prepare_relational_rows(
        schema, create_postgres_target_catalog(spark, *tables, None, "EMPTY")
    )
    assert_same_rows(validated_df.drop("row_id").collect(), expected)


@pytest.mark.parametrize(("adaptive", "passes"), [("true", 1), ("false", 2)])
def test_large_table_is_sharded_with_expected_scan_count(
    spark, output, adaptive, passes
):
    df = spark.range(6000, numPartitions=6).select(
        F.col("id").alias("row_id"), F.lit("HUGE").alias("tabla")
    )
    df, read_counter = with_read_counter(df, "row_id")
    spark_conf = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with settings(spark, spark_conf), new_export(spark, output) as export:
        export.writer(df, "tabla", "row_id").json(export.path)
    row_counts = [
        len(path.read_text().splitlines()) for path in Path(output).rglob("*.json")
    ]
    assert sum(row_counts) == 6000 and max(row_counts) < 1200
    assert read_counter.value == 6000 * passes


def test_resumed_paged_extract_writes_only_missing_pages(spark, output):
    table_col = F.when(F.col("id") % 2 == 0, "A").otherwise("B $")
    df = spark.range(50).select(
        F.col("id").alias("row_id"),
        table_col.alias("tabla"),
        F.lit(["x"]).alias("cells"),
    )
    extractor = PagedExtract(spark, output, page_size=10)
    pages_dir = f"{output}/paginas_de_10"
    extractor.extract(df, rows_per_wave=25)
    undo_last_commit(pages_dir)
    assert collect_sorted_values(extractor.index(), "tabla") == ["A"] * 3

    mtimes_before = get_file_mtimes(pages_dir)
    extractor.extract(df)
    mtimes_after = get_file_mtimes(pages_dir)
    assert mtimes_before.items() <= mtimes_after.items()
    assert collect_sorted_values(extractor.index(), "filas") == [5, 5, 10, 10, 10, 10]
    assert collect_sorted_values(extractor.read_page("B $", 3), "row_id") == [
        41,
        43,
        45,
        47,
        49,
    ]
    assert extractor.read_page("A", 4).isEmpty()
    extractor.extract(df)
    assert get_file_mtimes(pages_dir) == mtimes_after


def test_paged_extract_resumes_mid_table_without_rewriting_pages(spark, output):
    df = spark.range(95).selectExpr(
        "3 * id AS row_id", "'A' AS tabla", "array('x') AS cells"
    )
    extractor = PagedExtract(spark, output, page_size=10)
    commits = CommitFolder(spark, f"{output}/paginas_de_10")
    extractor.extract(df, rows_per_wave=35)
    undo_last_commit(commits.root)
    assert collect_sorted_values(extractor.index(), "pagina") == list(range(1, 8))

    for _ in range(2):
        extractor.extract(df)
    assert collect_sorted_values(
        spark.read.parquet(f"{commits.latest()}/INDICE"), "pagina"
    ) == [8, 9, 10]
    expected = [(page + 1, 30 * page, min(30 * page + 27, 282)) for page in range(10)]
    assert_same_rows(
        extractor.index().select("pagina", "primer_row_id", "ultimo_row_id").collect(),
        expected,
    )
