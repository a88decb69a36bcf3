"""Tests with hand-computed expected results for ties, nulls and boundary values.

These catch misread requirements that would also affect a SQL reference implementation.
All rows, log lines and corrupt text are synthetic.
"""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tamiz.queries.estate import LEGACY_OWNER
from tamiz.queries.index import analyses
from tamiz.sources.tables import DECLARED_SCHEMAS
from tests.comparing import assert_same_rows

SCHEMAS = DECLARED_SCHEMAS | {
    "applicants": "nombres string, apellidos string, municipio string, nivel_estudios string, "
    "anios_experiencia int, salario_esperado decimal(12,2), puntaje double",
    "vacancies": "salario decimal(12,2), plazas int",
    "applications": "puntaje double",
}


class DatasetBuilder:
    """Builds a directory of Parquet test datasets row by row."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, name, **values):
        self.rows[name].append({"owner_name": LEGACY_OWNER, **values})

    def table(self, name, columns, *rows):
        self.add("dict_tables", table_name=name)
        for position, column in enumerate(columns.split(), 1):
            self.add(
                "dict_columns",
                table_name=name,
                column_id=position,
                column_name=column,
                data_type="VARCHAR2",
            )
        for cells in rows:
            self.add(
                "source_rows",
                row_id=len(self.rows["source_rows"]),
                table_name=name,
                cells=list(cells),
            )

    def constraint(
        self,
        name,
        table,
        constraint_type,
        columns,
        r_constraint_name=None,
        r_owner=LEGACY_OWNER,
    ):
        reference = {"r_owner": r_owner, "r_constraint_name": r_constraint_name}
        self.add(
            "dict_constraints",
            constraint_name=name,
            table_name=table,
            constraint_type=constraint_type,
            **reference,
        )
        for position, column in enumerate(columns.split(), 1):
            self.add(
                "dict_constraint_columns",
                constraint_name=name,
                column_name=column,
                col_position=position,
            )

    def log(self, name, *lines):
        """Add log lines from (seconds after 10:00, message) pairs. A seconds value of None omits the timestamp."""
        for line_no, (second, message) in enumerate(lines, 1):
            prefix = (
                "" if second is None else f"2026-03-01 10:00:{second:02d},000 [INFO] "
            )
            self.add(
                "run_log", log_file=name, line_no=line_no, line_text=prefix + message
            )

    def gives(self, analysis, expected):
        for name, rows in self.rows.items():
            table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            )
            pq.write_table(table, self.folder / f"{name}.parquet")
        assert_same_rows(
            analyses()[analysis].run(self.spark, str(self.folder)).collect(), expected
        )


@pytest.fixture
def example(spark, tmp_path):
    return DatasetBuilder(spark, tmp_path)


def test_declared_key_violations(example):
    example.table(
        "T",
        "A B",
        ["1", "x"],
        ["1", "y"],
        ["01", "x"],
        ["2"],
        ["2", None],
        [],
        [None, None],
    )
    example.table("LONE", "A", ["1"], [None])
    example.table("EMPTY", "A")
    example.constraint("PK", "T", "P", "A B")
    example.constraint("UK", "T", "U", "A B")
    example.constraint("UK_UNKNOWN", "T", "U", "Z")
    example.constraint("NO_COLUMNS", "T", "U", "")
    example.constraint("CHECK", "T", "C", "A")
    example.constraint("PK_LONE", "LONE", "P", "A")
    example.constraint("UK_LONE", "LONE", "U", "A")
    example.constraint("PK_EMPTY", "EMPTY", "P", "A")
    example.gives(
        "declared_key_violations",
        [
            ("PK", "T", "P", 7, 4, 2, 4, False),
            ("UK", "T", "U", 7, 4, 1, 2, False),
            ("UK_UNKNOWN", "T", "U", 7, 7, 0, 0, True),
            ("PK_LONE", "LONE", "P", 2, 1, 0, 0, False),
            ("UK_LONE", "LONE", "U", 2, 1, 0, 0, True),
            ("PK_EMPTY", "EMPTY", "P", 0, 0, 0, 0, True),
        ],
    )


def test_foreign_key_orphans(example):
    example.table("P", "A B", "1x", "1x", "2y")
    example.table("C", "B A", "x1", "x1", "y1", "y1", "X1", "x", [None, "2"])
    example.table("EMPTY", "A")
    example.constraint("PK", "P", "P", "A B")
    example.constraint("PK_EMPTY", "EMPTY", "P", "A")
    example.constraint("FK", "C", "R", "A B", "PK")
    example.constraint("FK_SWAPPED", "P", "R", "B A", "PK")
    example.constraint("FK_TO_EMPTY", "C", "R", "A", "PK_EMPTY")
    example.constraint("FK_FROM_EMPTY", "EMPTY", "R", "A", "PK_EMPTY")
    example.constraint("FK_UNKNOWN_COLUMN", "C", "R", "Z", "PK_EMPTY")
    example.constraint("FK_ABROAD", "C", "R", "A B", "PK", r_owner="OTRO")
    example.constraint("FK_TO_NOTHING", "C", "R", "A", "GONE")
    example.gives(
        "foreign_key_orphans",
        [
            ("FK", "C", "P", 5, 3, 2),
            ("FK_SWAPPED", "P", "P", 3, 3, 2),
            ("FK_TO_EMPTY", "C", "EMPTY", 6, 6, 2),
            ("FK_FROM_EMPTY", "EMPTY", "EMPTY", 0, 0, 0),
            ("FK_UNKNOWN_COLUMN", "C", "EMPTY", 0, 0, 0),
        ],
    )


def test_backup_table_diff(example):
    example.table("T", "A B NEW", "1xp", "1xq", "1xr", ["2"], ["3", ""])
    example.table("T_BK2024", "B A", "x1", [None, "2"], [None, "2"], [None, "3"])
    example.table("T_BK2025", "a", "7", "8")
    example.table("T_BK2026", "A")
    for name in ("T_BK24", "T_BK20245", "t_BK2024", "U_BK2024"):
        example.table(name, "A", "1")
    expected = [
        ("T_BK2024", "T", 2, 2, 3, 2),
        ("T_BK2025", "T", 0, 2, 3, 0),
        ("T_BK2026", "T", 1, 0, 5, 0),
    ]
    example.gives("backup_table_diff", expected)


def test_log_retry_list(example):
    def make_attempt(second, table, *outcomes):
        return (second, f" PROCESANDO 1/9: {table} "), *(
            (second, outcome) for outcome in outcomes
        )

    success_msg = "STATUS: EXITOSO"
    error_msg = "ERROR en tabla X: boom"
    example.log(
        "a",
        *make_attempt(1, "RELAPSED", error_msg),
        *make_attempt(2, "RELAPSED", success_msg),
        *make_attempt(3, "RELAPSED", "STATUS: SIN DATOS"),
        *make_attempt(4, "RELAPSED", error_msg, success_msg),
        *make_attempt(5, "RELAPSED", "STATUS: SKIP"),
        *make_attempt(None, "RELAPSED", success_msg),
        *make_attempt(60, "RELAPSED", success_msg),
        *make_attempt(7, "TIED", success_msg),
        *make_attempt(9, "MENDED", f"{error_msg} {success_msg}"),
    )
    example.log(
        "b",
        (0, success_msg),
        *make_attempt(8, "MENDED", error_msg),
        *make_attempt(7, "TIED"),
    )
    example.gives(
        "log_retry_list",
        [
            ("RELAPSED", "ERROR", "a", datetime(2026, 3, 1, 10, 0, 4), 4, 2),
            ("TIED", "INCOMPLETO", "b", datetime(2026, 3, 1, 10, 0, 7), 2, 1),
        ],
    )


def test_numeric_statistics(example):
    for years, score in (
        (1, float("nan")),
        (2, float("inf")),
        (2, -999.0),
        (7, None),
        (None, float("-inf")),
    ):
        example.add("applicants", anios_experiencia=years, puntaje=score)
    for salary in ("0.50", "4.50"):
        example.add("vacancies", salario=Decimal(salary), plazas=3)
    empty_stats = (0, *[None] * 7)
    example.gives(
        "numeric_statistics",
        [
            (
                "applicants",
                "anios_experiencia",
                4,
                3.0,
                (22 / 3) ** 0.5,
                1.0,
                1.75,
                2.0,
                3.25,
                7.0,
            ),
            ("applicants", "salario_esperado", *empty_stats),
            ("applicants", "puntaje", 1, -999.0, None, *[-999.0] * 5),
            ("vacancies", "salario", 2, 2.5, 8**0.5, 0.5, 1.5, 2.5, 3.5, 4.5),
            ("vacancies", "plazas", 2, 3.0, 0.0, *[3.0] * 5),
            ("applications", "puntaje", *empty_stats),
        ],
    )


def test_corrupt_text_repair(example):
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    names = [
        "Jos?",
        "Jos?",
        "José",
        "Josè",
        "Jose",
        "josé",
        f"Jos{replacement_char}",
        "José",
        "Pe?a",
        "Pe😀a",
        "Pe😀a",
        "Peña",
    ]
    for name in [*names, "??", None]:
        example.add("applicants", nombres=name)
    example.add("applicants", municipio="Jos?")
    example.gives(
        "corrupt_text_repair",
        [
            ("nombres", "Jos?", 2, 2, "Josè"),
            ("nombres", "Pe?a", 1, 2, "Pe😀a"),
            ("nombres", "??", 1, 0, None),
            ("municipio", "Jos?", 1, 0, None),
        ],
    )


def test_relational_export(example):
    noon = "2024-02-29 12:00:00"
    cases = [
        (
            ["1", "-0.5", f"{noon}.5 +01:00", "", "ignored"],
            None,
            None,
            ["1", "-0.5", f"{noon}.5 +01:00", ""],
        ),
        (
            [str(2**63 - 1), None, None, 'a\x01"\\\n'],
            None,
            None,
            [str(2**63 - 1), None, None, 'a"\\\n'],
        ),
        ([str(2**63), "x"], "TIPO", "ID", None),
        ([None, "x"], "NULO", "ID", None),
        (["1", "1e3", noon, "a"], "TIPO", "AMOUNT", None),
        (["3", "1", "2023-02-29 12:00:00", "a"], "TIPO", "SINCE", None),
        (["4", "1", noon], "NULO", "NAME", None),
        (["5", "1", noon, "a"], "DUPLICADO", None, None),
        (["\x025", "2", noon, "b"], "DUPLICADO", None, None),
    ]
    example.table("T", "ID AMOUNT SINCE NAME", *(cells for cells, *_ in cases))
    column_overrides = [
        {"data_type": "integer"},
        {"data_type": "NUMBER"},
        {"data_type": "TIMESTAMP(6)"},
        {"nullable": "N"},
    ]
    for column, override in zip(
        example.rows["dict_columns"], column_overrides, strict=True
    ):
        column.update(override)
    example.constraint("PK", "T", "P", "ID")
    example.table("KEYLESS", "A", "x", "x")
    example.table("ELSEWHERE", "A", "x")
    for table, destination in (
        ("T", "POSTGRESQL"),
        ("KEYLESS", "POSTGRESQL"),
        ("ELSEWHERE", "MONGODB"),
    ):
        example.add("catalog_entries", tabla=table, destino_sugerido=destination)
    expected = [
        (row_id, "T", *expected_fields)
        for row_id, (_, *expected_fields) in enumerate(cases)
    ]
    example.gives(
        "relational_export",
        expected + [(row_id, "KEYLESS", None, None, ["x"]) for row_id in (9, 10)],
    )
