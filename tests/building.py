"""Helpers for building small test inputs and inspecting query plans and job output."""

import io
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.sources.schema import SourceSchema
from tamiz.sources.tables import DECLARED_SCHEMAS, local_table

OWNER = "TIENDA"


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return local_table(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def make_source_schema(
    spark: SparkSession,
    tables: Mapping[str, tuple[str, Sequence[Sequence[str | None]]]],
    primary_keys: Mapping[str, str] | None = None,
    foreign_keys: Sequence[tuple[str, str, str]] = (),
) -> SourceSchema:
    """Build a source schema from table, primary key and foreign key specs.

    The formats are `{table: ("ID:NUMBER NAME", rows)}`, `{table: "key columns"}` and `(table, column, parent)`.
    """
    constraints = [
        (f"PK_{table}", table, "P", None, names)
        for table, names in (primary_keys or {}).items()
    ]
    constraints += [
        (f"FK_{table}_{name}", table, "R", f"PK_{parent}", name)
        for table, name, parent in foreign_keys
    ]
    rows = [
        (table, cells)
        for table, (_, table_rows) in tables.items()
        for cells in table_rows
    ]
    rows_by_table = {
        "source_rows": [(row_id, *row) for row_id, row in enumerate(rows, 1)],
        "dict_tables": [(table, OWNER, None, 100, None) for table in tables],
        "dict_columns": [
            (
                table,
                OWNER,
                pos,
                *f"{column}:VARCHAR2".split(":")[:2],
                10,
                None,
                None,
                "Y",
            )
            for table, (layout, _) in tables.items()
            for pos, column in enumerate(layout.split(), 1)
        ],
        "dict_constraints": [
            (name, OWNER, table, kind, OWNER, key)
            for name, table, kind, key, _ in constraints
        ],
        "dict_constraint_columns": [
            (name, OWNER, column, pos)
            for name, *_, key in constraints
            for pos, column in enumerate(key.split(), 1)
        ],
    }
    return SourceSchema(
        lambda name: make_df(spark, DECLARED_SCHEMAS[name], rows_by_table[name]), OWNER
    )


def make_catalog(spark: SparkSession, *tables: str, name: str = "normal") -> DataFrame:
    entries = [
        (entry_id, name, table, None, "MONGODB", False, None)
        for entry_id, table in enumerate(tables, 1)
    ]
    return make_df(spark, DECLARED_SCHEMAS["catalog_entries"], entries)


def as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def collect_sorted_values(df: DataFrame, name: str) -> list:
    return sorted(row[0] for row in df.select(name).collect())


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def paths_to_scans(df: DataFrame, *columns: str) -> list[list[str]]:
    """For each physical plan scan that reads `columns`, return its ancestor operator names from parent to root."""

    def walk(node, ancestors: list[str]) -> Iterator[list[str]]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.initialPlan()]
        if not children and set(columns) <= set(node.schema().fieldNames()):
            yield ancestors
        for child in children:
            yield from walk(child, [node.nodeName(), *ancestors])

    return list(walk(df._jdf.queryExecution().executedPlan(), []))


def collect_operator_metrics(
    df: DataFrame, operator_prefix: str, metric: str
) -> list[int]:
    """Execute `df` and return `metric` for each executed operator whose name starts with `operator_prefix`."""

    def walk(node) -> Iterator[int]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        elif node.nodeName().startswith(operator_prefix):
            yield node.metrics().apply(metric).value()
        for child in children:
            yield from walk(child)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def with_read_counter(df: DataFrame, name: str) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented `df` and an accumulator counting how many values of column `name` Spark evaluates."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read(value):
        read_count.add(1)
        return value

    return (
        df.withColumn(name, F.udf(count_read, df.schema[name].dataType)(name)),
        read_count,
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def undo_last_commit(folder: str) -> None:
    """Delete the latest commit marker in `folder` to simulate a job that stopped just before writing it."""
    max(Path(folder, "_commits").glob("[0-9]*")).unlink()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
