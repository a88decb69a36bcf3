"""Tests for text files, scans and the live database. Corrupt bytes and all database contents are synthetic."""

import re
import uuid
from contextlib import closing

import pytest
from py4j.protocol import CALL_COMMAND_NAME
from tamiz.plans.log_ingest import ingest_logs
from tamiz.queries import catalogs, extracts, rows
from tamiz.sources.text_files import list_hidden_files, read_logs
from tests.building import OWNER, as_dict, explain_plan, settings, collect_sorted_values

DATABASE_SETUP_SQL = f"""
CREATE TABLE ALL_TABLES (
    OWNER VARCHAR(30), TABLE_NAME VARCHAR(30), NUM_ROWS INT, AVG_ROW_LEN INT, LAST_ANALYZED TIMESTAMP);
CREATE TABLE ALL_TAB_COLUMNS (
    OWNER VARCHAR(30) DEFAULT '{OWNER}', TABLE_NAME VARCHAR(30) DEFAULT 'a "b"', COLUMN_ID INT, COLUMN_NAME VARCHAR(30),
    DATA_TYPE VARCHAR(30), DATA_LENGTH INT, DATA_PRECISION INT, DATA_SCALE INT, NULLABLE CHAR(1));
CREATE VIEW ALL_CONSTRAINTS (OWNER, CONSTRAINT_NAME, TABLE_NAME, CONSTRAINT_TYPE, R_OWNER, R_CONSTRAINT_NAME)
    AS VALUES ('{OWNER}', 'PK', 'BIG', 'P', '-', '-');
CREATE VIEW ALL_CONS_COLUMNS (OWNER, CONSTRAINT_NAME, COLUMN_NAME, POSITION) AS VALUES ('{OWNER}', 'PK', 'ID', 1);
INSERT INTO ALL_TABLES (OWNER, TABLE_NAME)
    VALUES ('{OWNER}', 'a "b"'), ('{OWNER}', 'BIG'), ('{OWNER}', 'EMPTY'), ('{OWNER}', 'DROPPED'), ('OTRO', 'BIG');
INSERT INTO ALL_TAB_COLUMNS (COLUMN_ID, COLUMN_NAME, DATA_TYPE)
    VALUES (1, 'PRICE', 'NUMBER'), (2, 'FOTO', 'BLOB'), (3, 'SINCE', 'DATE'), (4, 'SEEN', 'DATE'), (5, 'n.x', 'CLOB');
CREATE TABLE {OWNER}."a ""b"\"" (PRICE DECIMAL(7, 2), FOTO BLOB, SINCE DATE, SEEN TIMESTAMP, "n.x" CLOB);
INSERT INTO {OWNER}."a ""b"\"" VALUES (100, CAST(X'FF' AS BLOB), '2024-02-29', '2024-01-10 02:30:00.5', 'año');
INSERT INTO {OWNER}."a ""b"\"" (PRICE) VALUES (0.5);
CREATE TABLE {OWNER}.EMPTY (ID INT);
CREATE TABLE {OWNER}.BIG (ID INT);
INSERT INTO {OWNER}.BIG VALUES (NULL), (7), {", ".join(f"({number})" for number in range(-5, 23))}
"""


def execute(spark, url, script):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in script.split(";"):
            connection.createStatement().execute(statement)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 9 == 0 else f"line {line_no}" for line_no in range(1, 3001)
    ]
    (tmp_path / "a b+%.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = read_logs(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(row) for row in actual] == [
        ("a b+%.log", *line) for line in enumerate(lines, 1)
    ]


def test_distinguishes_logs_by_path_and_reports_hidden_files(spark, tmp_path, caplog):
    for name in ("a/run.log", "b/run.log", "_old.log", "b/.trash/run.log"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name, encoding="utf-8")
    for path in (str(tmp_path), f"{tmp_path.as_uri()}/*/run.log"):
        logs = as_dict(read_logs(spark, path), "log_file", "line_text")
        assert logs == {name: name for name in ("a/run.log", "b/run.log")}
    assert collect_sorted_values(
        read_logs(spark, str(tmp_path / "a/run.log")), "log_file"
    ) == ["run.log"]
    assert (
        list_hidden_files(spark, str(tmp_path)) == ["_old.log", "b/.trash/run.log"]
        and "_old.log" in caplog.text
    )


def test_small_logs_avoid_per_file_py4j_calls_and_tasks(spark, tmp_path, monkeypatch):
    names = [f"{i}/run.log" for i in range(300)]
    for name in [*names, "7/_old.log"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name, encoding="utf-8")
    sc, commands = spark.sparkContext, []
    client = sc._gateway._gateway_client
    original_send = client.send_command
    with monkeypatch.context() as patch:
        patch.setattr(
            client,
            "send_command",
            lambda command, **kwargs: commands.append(command)
            or original_send(command, **kwargs),
        )
        assert list_hidden_files(spark, str(tmp_path)) == ["7/_old.log"]
    assert (
        sum(command.startswith(CALL_COMMAND_NAME) for command in commands)
        < len(names) / 3
    )

    sc.addJobTag("small-logs")
    try:
        assert as_dict(read_logs(spark, str(tmp_path)), "log_file", "line_text") == {
            name: name for name in names
        }
    finally:
        sc.removeJobTag("small-logs")
    tracker = sc.statusTracker()
    jobs = map(
        tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag("small-logs")
    )
    assert max(tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs) < len(
        names
    )


def test_reports_hidden_log_with_colon_in_name(spark, tmp_path):
    for name, text in {"_10:30.log": "line", "_SUCCESS": "", "run.log": "line"}.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    assert list_hidden_files(spark, str(tmp_path)) == ["_10:30.log"]


def test_undecodable_bytes_are_replaced(spark, tmp_path, output):
    log_path = tmp_path / "run.log"
    log_path.write_bytes(
        b"2026-03-01 10:00:00,000 [INFO]  PROCESANDO 1/1: A\xd1O\r\nVAC\xcdA"
    )
    parsed = (
        ingest_logs(spark, str(log_path), output)
        .orderBy("linea")
        .select("nivel", "mensaje", "tabla_actual")
    )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert [tuple(row) for row in parsed.collect()] == [
        ("INFO", f" PROCESANDO 1/1: A{replacement_char}O", f"A{replacement_char}O"),
        (None, f"VAC{replacement_char}A", f"A{replacement_char}O"),
    ]


def test_date_and_batch_filters_are_pushed_down(spark, small):
    assert "GreaterThanOrEqual(fecha_evento" in explain_plan(
        extracts.read_by_date(spark, small)
    )
    assert "EqualTo(lote,202506)" in explain_plan(extracts.read_by_batch(spark, small))


@pytest.mark.parametrize(
    ("analysis", "unread"),
    [(rows.dirty_rows, "descripcion|logo"), (catalogs.stale_statistics, "cells")],
)
def test_unused_columns_are_pruned(spark, small, analysis, unread):
    read_schemas = re.findall("ReadSchema: .*", explain_plan(analysis(spark, small)))
    assert read_schemas and not re.search(unread, "".join(read_schemas))
