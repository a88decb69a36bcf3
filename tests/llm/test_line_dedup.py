"""Tests for line deduplication: reference SQL, hand-written cases and the incremental index. Texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tamiz.llm import queries
from tamiz.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.building import (
    as_dict,
    get_file_mtimes,
    make_df,
    explain_plan,
    settings,
    undo_last_commit,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    assert_other_columns_are_untouched,
    documents,
    edge_case_rows,
)


def test_applies_each_line_deduplication_rule(spark):
    texts = {
        1: "Shared line one\nshort one\nSHARED LINE ONE\nÉcole normale\n😀😀😀😀😀😀😀😀😀\n0123456789",
        2: " \t shared LINE one\r\nshort one\nécole normale\n😀😀😀😀😀😀😀😀😀\n\n0123456789\n",
        3: "shared line one\n\x0bshared line one\x0c",
        4: "\xa0shared line one\nshared  line one\nonly here, twice\nonly here, twice",
        5: None,
    }
    rows = drop_repeated_lines(documents(spark, list(texts.items()))).collect()
    assert {row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in rows} == {
        1: (6, 0, texts[1]),
        2: (7, 2, "short one\nécole normale\n😀😀😀😀😀😀😀😀😀\n\n"),
        3: (2, 2, ""),
        4: (4, 0, texts[4]),
        5: (1, 0, ""),
    }
    assert_other_columns_are_untouched(rows)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_and_empty_tables_match_reference_sql(spark, output, rows):
    documents(spark, rows).write.parquet(f"{output}/documents.parquet")
    assert_matches_sql(
        queries.repeated_lines(spark, output), queries.REPEATED_LINES_SQL, output
    )


def test_corpus_results_match_reference_sql_without_python_udfs(spark, medium):
    result = queries.repeated_lines(spark, medium)
    assert_matches_sql(result, queries.REPEATED_LINES_SQL, medium)
    assert "Python" not in explain_plan(result) and "Arrow" not in explain_plan(result)


def create_batch_df(spark, batch_id):
    """Create a one-document batch with a new line, a line from the previous batch, and a line common to all batches."""
    text = (
        f"line of batch {batch_id}\nline of batch {batch_id - 1}\nline of every batch"
    )
    return make_df(spark, "doc_id bigint, text string", [(100 - batch_id, text)])


def test_deduplicates_against_earlier_batches_across_compactions_and_sessions(
    spark, output
):
    def process_batch(batch_id):
        index = LineIndex(spark, f"{output}/my lines", fanout=2, buckets=2 + batch_id)
        return (
            index.deduplicate(create_batch_df(spark, batch_id), batch_id).first().text
        )

    assert [process_batch(batch_id).count("\n") + 1 for batch_id in range(5)] == [
        3,
        1,
        1,
        1,
        1,
    ]
    index = LineIndex(spark, f"{output}/my lines")
    assert [run[1:] for run in index.runs()] == [(2, 0, 3, 2), (0, 4, 4, 2)]
    assert index.owners(index.runs()).count() == 7
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]

    mtimes_before = get_file_mtimes(output)
    assert process_batch(2) == "line of batch 2"
    assert get_file_mtimes(output) == mtimes_before


def test_uncommitted_batch_does_not_affect_index(spark, output):
    index = LineIndex(spark, output, buckets=2)
    index.deduplicate(create_batch_df(spark, 5), 5)
    undo_last_commit(output)
    assert as_dict(
        index.deduplicate(create_batch_df(spark, 6), 6), "doc_id", "n_dropped"
    ) == {94: 0}
    with pytest.raises(ValueError, match="Batch 5"):
        index.deduplicate(create_batch_df(spark, 5), 5)


def test_runs_are_sorted_and_not_shuffled_in_joins(spark, output):
    index = LineIndex(spark, output, buckets=4)
    index.deduplicate(
        spark.range(200).selectExpr("id AS doc_id", "'numbered line ' || id AS text"), 0
    )
    run_df = index.open(index.runs()[0])
    files = (
        run_df.groupBy(F.input_file_name())
        .agg(F.collect_list("high").alias("hashes"))
        .collect()
    )
    assert len(files) == 4 and all(file.hashes == sorted(file.hashes) for file in files)

    batch_df = (
        spark.range(9)
        .selectExpr("id AS high", "id + 1 AS low")
        .repartition(4, "high", "low")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            explain_plan(
                batch_df.join(run_df.hint("merge"), ["high", "low"], "anti")
            ).count(") Exchange")
            == 1
        )
