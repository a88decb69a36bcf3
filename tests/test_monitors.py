"""Tests that streaming monitor results are independent of input batching, arrival order and restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tamiz.queries.index import analyses
from tamiz.sources.tables import stream_table
from tamiz.streaming.monitors import ROCKSDB, STATE_STORE_SETTING, track_runs
from tests.comparing import assert_matches_sql

STREAMED_TABLES = {
    "stream_row_quarantine": "applications",
    "stream_duplicate_keys": "applications",
    "stream_daily_quality": "applications",
    "stream_column_profile": "applicants",
    "stream_schema_inventory": "source_rows",
    "stream_log_progress": "run_log",
    "stream_master_inventory": "inventory_files",
}


def simulate_crash_before_commit(output):
    """Delete the last checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_batch_result_after_late_files_and_crash(
    spark, awkward, tmp_path, output, name, table
):
    rows = pq.read_table(f"{awkward}/{table}.parquet")
    input_dir = tmp_path / "inbox"
    (input_dir / f"{table}.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{awkward}/dict_columns.parquet"),
        input_dir / "dict_columns.parquet",
    )
    analysis = analyses()[name]
    for batch_index in range(3):
        path = input_dir / f"{table}.parquet/{batch_index}.parquet"
        pq.write_table(rows.take(list(range(batch_index, len(rows), 3))), path)
        # Backdate each file to a month before the previous one to simulate late arrival.
        mtime = time.time() - batch_index * timedelta(days=30).total_seconds()
        os.utime(path, (mtime, mtime))
        result = analysis.run(spark, str(input_dir), output)
        if batch_index == 1:
            simulate_crash_before_commit(output)
    assert_matches_sql(result, analysis.sql, awkward)


def test_started_monitor_stays_active(spark, small, output):
    monitor = track_runs(stream_table(spark, small, "run_log"), output)
    query = monitor.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert not monitor.read().isEmpty()
    finally:
        query.stop()


@pytest.mark.parametrize("chosen", [None, ROCKSDB.replace("RocksDB", "HDFSBacked")])
def test_duplicate_key_state_store_defaults_to_rocksdb_unless_configured(
    spark, small, output, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set(STATE_STORE_SETTING, chosen)
    analyses()["stream_duplicate_keys"].run(session, small, output)
    assert (chosen or ROCKSDB) in Path(output, "checkpoint", "offsets", "0").read_text(
        encoding="utf-8"
    )
    assert session.conf.get(STATE_STORE_SETTING, None) == chosen
