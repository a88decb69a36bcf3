"""Tests that column value analyses shuffle only the required data and handle edge-case rows."""

import pytest
from pyspark.sql import functions as F

from tamiz.operators import cells
from tamiz.operators.keys import key_candidates
from tamiz.runtime.scratch import materialize
from tests.building import collect_operator_metrics, paths_to_scans, make_source_schema
from tests.comparing import assert_same_rows

ROW_COUNT = 500


def shuffled(df):
    return sum(collect_operator_metrics(df, "Exchange", "shuffleRecordsWritten"))


def test_key_candidates_does_not_shuffle_keyed_tables_or_lob_columns(
    spark, without_broadcast
):
    rows = [[str(n), "x"] for n in range(ROW_COUNT)]
    tables = {
        "KEYED": ("ID T", rows),
        "NOTES": ("L:CLOB T", rows),
        "B": ("ID", [["1"], ["2"]]),
    }
    schema = make_source_schema(spark, tables, {"KEYED": "ID"})
    schema.rows = materialize(schema.rows)
    candidates = key_candidates(schema)
    assert 0 < shuffled(candidates) < ROW_COUNT / 10
    assert_same_rows(candidates.collect(), [("B", 1, "ID", 2)])


def test_key_candidates_does_not_broadcast_row_counts(spark):
    (plan_path,) = paths_to_scans(
        key_candidates(make_source_schema(spark, {"A": ("ID", [["1"], ["2"]])})),
        "tabla",
        "filas",
    )
    assert next(node for node in plan_path if node.endswith("Join")) == "SortMergeJoin"


def test_key_candidates_handles_edge_case_rows(spark, any_broadcast):
    tables = {
        "A": (
            "ID BLANK GAP SHORT",
            [["1", "", None, "a", "surplus"], ["01", " ", "b"]],
        ),
        "NO_CELLS": ("ID", [["1"], ["2"], None]),
        "COPIED": ("ID", [["1"], ["twice"]]),
        "SINGLE": ("ID", [["1"]]),
        "EMPTY": ("ID", []),
        None: ("ID", [["1"], ["2"]]),
    }
    schema = make_source_schema(spark, tables)
    schema.rows = schema.rows.union(schema.rows.filter(F.get("cells", 0) == "twice"))
    assert_same_rows(
        key_candidates(schema).collect(), [("A", 1, "ID", 2), ("A", 2, "BLANK", 2)]
    )


@pytest.mark.parametrize(("analysis", "kind"), [(key_candidates, "NUMBER")])
def test_saturated_bitmap_filter_adds_no_false_positives_to_result(
    spark, without_broadcast, monkeypatch, analysis, kind
):
    monkeypatch.setattr(cells, "_FILTER_WORDS", 1)
    rows = [["1", "a"], ["2", "b"]]
    expected_tables = {f"T{n}": (f"ID:{kind} L:CLOB", rows) for n in range(ROW_COUNT)}
    schema = make_source_schema(
        spark, expected_tables | {"KEYED": ("ID:NUMBER", rows)}, {"KEYED": "ID"}
    )
    actual = analysis(schema).select(*cells.COLUMN_KEY).distinct()
    assert_same_rows(actual.collect(), [(table, 1) for table in expected_tables])
