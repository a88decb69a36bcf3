"""Tests for upserts and the incremental load built on them. The corrupt text is synthetic test data."""

from unittest.mock import Mock

import pytest

from tamiz.plans.incremental_load import IncrementalLoad, LoadRules
from tamiz.runtime import filesystem
from tamiz.sinks.commits import CommitFolder
from tamiz.sinks.keyed_table import KeyedTable
from tests.building import (
    as_dict,
    with_read_counter,
    get_file_mtimes,
    make_df,
    undo_last_commit,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows

RULES = LoadRules(
    key=["id"], batch_column="batch", version_order=["version"], payload=["state"]
)
ROWS = [
    (1, 2, "new", 1),
    (1, 1, "late", 2),
    (1, 2, "new", None),
    (2, None, "only", 2),
    (2, 9, "b?d", 1),
    (None, 1, "", 2),
]
TARGET_ROWS = [(1, 2, "new", 3), (2, None, "only", 1)]


@pytest.fixture
def load(spark, output):
    return IncrementalLoad(
        make_df(spark, "id int, version int, state string, batch int", ROWS),
        RULES,
        output,
    )


def test_failed_commit_is_not_visible(spark, output):
    commits = CommitFolder(spark, output)
    with pytest.raises(RuntimeError), commits.commit() as path:
        spark.range(3).write.parquet(f"{path}/rows")
        raise RuntimeError
    assert commits.read_all("rows", "id bigint").isEmpty()


def test_upsert_keeps_latest_value_across_compactions(spark, output):
    schema = "key int, value int"
    table = KeyedTable(
        spark, output, make_df(spark, schema, []).schema, ["key"], compact_every=2
    )
    for value in range(4):
        table.upsert(make_df(spark, schema, [(None, value), (value, value)]))
    assert as_dict(table.read(), "key", "value") == {None: 3, 0: 0, 1: 1, 2: 2, 3: 3}
    assert len({path.split("/rows/")[0] for path in table.read().inputFiles()}) == 2


def test_interrupted_load_resumes_with_pending_batches(load, output):
    load.load_pending(batches_per_load=2)
    undo_last_commit(output)
    assert collect_sorted_values(load.pending_batches(), "batch") == [2]
    load.load_pending()
    assert_same_rows(load.target().collect(), TARGET_ROWS)
    assert collect_sorted_values(load.quarantine(), "rejection_reason") == [
        "CARACTER_CORRUPTO_EN_state | ",
        "NULO_EN_CAMPO_OBLIGATORIO_id | ",
    ]


def test_load_is_order_independent_and_idempotent(load, output):
    for batch in (2, None, 1):
        load.load(batch)
    assert_same_rows(load.target().collect(), TARGET_ROWS)
    mtimes_before = get_file_mtimes(output)
    load.load(1, None)
    load.load_pending()
    assert get_file_mtimes(output) == mtimes_before


def test_source_is_classified_once_across_loads(spark, output):
    source_df, read_counter = with_read_counter(
        make_df(spark, "id int, version int, state string, batch int", ROWS), "version"
    )
    load = IncrementalLoad(source_df, RULES, output)
    load.load_pending()
    assert len(CommitFolder(spark, output).paths()) == 3 and read_counter.value == len(
        ROWS
    )


def test_records_raw_batch_ids_and_skips_empty_batches(spark, output):
    source_df = make_df(
        spark,
        "id int, version int, state string, batch string",
        [(1, 1, "new", "a\x01")],
    )
    load = IncrementalLoad(source_df, RULES, output)
    load.load("a\x01", "not yet there")
    assert collect_sorted_values(load.loaded_batches(), "batch") == ["a\x01"]


def test_writer_lists_commits_only_once(spark, output, monkeypatch):
    monkeypatch.setattr(
        filesystem, "list_names", list_names_spy := Mock(wraps=filesystem.list_names)
    )
    table = KeyedTable(spark, output, spark.range(1).schema, ["id"], compact_every=2)
    for _ in range(4):
        table.upsert(spark.range(1))
    assert (table.next_number(), list_names_spy.call_count) == (4, 1)
