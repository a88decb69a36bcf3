"""Generate a small dataset consisting mostly of edge cases.

All names, addresses and corrupted strings are synthetic. Values are sampled from short
lists so that ties, duplicates and near-duplicates are frequent.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NBSP = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
LOST = "\N{REPLACEMENT CHARACTER}"
FACE = "\N{GRINNING FACE}"
WIDE_Z = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"

EMAIL_ADDRESSES = [
    "a@b.co",
    "A@B.CO",
    "a@b.co\n",
    "a@b.co\n\n",
    "a@b.co\r",
    "a\x01@b.co",
    " c@d.org ",
    "a@b.c",
    "ñ@b.co",
]
SPELLINGS = [
    "José",
    "Josè",
    "Jos?",
    "Jose",
    f"Jos{LOST}",
    f"Jos{FACE}",
    "?andú",
    "Ñand?",
    "?and?",
    "Ñandú",
    "?",
]
CSV_EDGE_CASES = [
    'say "hi"',
    '"',
    '""',
    "a;b",
    "back\\",
    '\\"',
    "x\r\ny",
    "x\ry",
    "\n",
    "\tt ",
    "#c",
    "null",
    "\\N",
]
TEXTS = [
    *EMAIL_ADDRESSES,
    *SPELLINGS,
    *CSV_EDGE_CASES,
    "",
    " ",
    "\x00\x1f",
    LOST,
    "\x7f",
    FACE,
    WIDE_Z,
]
NUMBERS = [
    "0",
    "-0",
    "01",
    "1.0",
    "1.",
    "-1.50",
    "1e3",
    "1\n",
    "1\x02",
    "9" * 18,
    "9" * 19,
    "9" * 39,
    "",
    "١",
]
DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "1900-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2100-12-31",
    "2101-01-01",
]
DATETIME_STRINGS = [
    *DATE_STRINGS,
    "2024-1-1",
    "2024-02-29\n",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01T10:00:00",
]
DATETIME_STRINGS += [
    f"{day} 02:30:00{suffix}"
    for day in (*DATE_STRINGS, "2024-03-10")
    for suffix in ("", ".5 +01:00")
]
KEYS = ["1", "2", "3", "4", "5", "6", "7", "8", "01", "1\x01", ""]
# 2024-03-10 02:30 does not exist in time zones that observe US daylight saving time.
TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 3, 10, 3, 15),
    datetime(2025, 1, 1),
    datetime(2025, 3, 31, 23, 59, 59, 999_900),
    datetime(2025, 4, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]

TABLES = [
    "HUB",
    "hub",
    "123",
    'Q"T',
    "IX$A$I",
    "AÑO x",
    "O'K",
    f"T{FACE}",
    f"T{WIDE_Z}",
    *(f"T{n}" for n in range(21)),
]
COLUMNS = {
    **{name: ("NUMBER", KEYS) for name in ("ID", "ID_PADRE", "id", "FILE_ID")},
    'Q"C': ("INTEGER", NUMBERS),
    "MONTO": ("NUMBER", NUMBERS),
    "TASA": ("BINARY_FLOAT", NUMBERS),
    "ALTA": ("DATE", DATETIME_STRINGS),
    "VISTO": ("TIMESTAMP(6) WITH TIME ZONE", DATETIME_STRINGS),
    "DIA": ("VARCHAR2", DATE_STRINGS[:1] * 9 + DATETIME_STRINGS[:10]),
    "NOMBRE": ("NVARCHAR2", TEXTS),
    "correo": ("VARCHAR2", EMAIL_ADDRESSES),
    "EMAIL_FOTO": ("RAW", TEXTS),
    "CONTACTO": ("CHAR", EMAIL_ADDRESSES[:4]),
    "MANDATARIO_XML": ("CLOB", TEXTS),
    "FIRMA": ("LONG RAW", TEXTS),
}
UNUSUAL_TYPES = ["number(5)", "NUMBER (5)", "BLOB", "XMLTYPE", "LONG", "NCHAR", "FLOAT"]
LOG_MESSAGES = [
    *[" PROCESANDO {n}/9: {table}"] * 5,
    f" PROCESANDO 1/2: {NBSP}{{table}}\t",
    f" PROCESANDO 1/2: {{table}}{LINE_SEPARATOR}x",
    " PROCESANDO 1/2:  ",
    " PROCESANDO 1/2: ",
    " PROCESANDO 1/2: {table} STATUS: EXITOSO",
    *["STATUS: EXITOSO.", "Progreso [{table}]: {n} registros cargados."] * 4,
    "STATUS: SKIP",
    f"STATUS: TABLA VAC{LOST}A",
    "STATUS: SIN DATOS",
    "TABLA MASIVA: {table} ({n} reg). STATUS: TABLA VACÍA",
    "TABLA MASIVA: {table} ({n} reg)",
    "TABLA MASIVA: {table} (",
    "TABLA CON POCOS REGISTROS: {table} ({n})",
    "ERROR en tabla {table}: ORA-00942: gone ORA-01555",
    "ORA-123456 ERROR en tabla {table} : x",
    "ERROR en tabla {table}: ORA-12 STATUS: SKIP",
    "ERROR en tabla {table}:",
    "",
]


def write_edge_case_tables(folder: Path, reference_dir: Path, seed: int = 0) -> None:
    """Write edge-case tables to `folder`, using the schemas of the tables in `reference_dir`."""
    rng = random.Random(seed)
    rows_by_table = {
        **_generate_legacy_schema(rng),
        **_generate_catalogs_and_lists(rng),
        "run_log": _generate_logs(rng),
        "inventory_files": _generate_inventory_files(rng),
    }
    for path in sorted(reference_dir.glob("*.parquet")):
        schema = pq.ParquetDataset(path).schema
        rows = rows_by_table.get(path.stem) or _generate_typed_rows(
            rng, schema, 0 if path.stem == "labels" else 150
        )
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / path.name)


def write_empty_tables(folder: Path, reference_dir: Path) -> None:
    for path in reference_dir.glob("*.parquet"):
        pq.write_table(pq.ParquetDataset(path).schema.empty_table(), folder / path.name)


def _random_value_or_null(rng: random.Random, values: list, null_rate: float = 0.15):
    return None if rng.random() < null_rate else rng.choice(values)


def _generate_typed_rows(
    rng: random.Random, schema: pa.Schema, count: int
) -> list[dict]:
    def get_candidate_values(field: pa.Field) -> list:
        if field.name == "lote":
            return [202401, 202506, 202507, -1]
        if field.name == "num_doc":
            return ["", " ", "7", " 7", "7\x01", *map(str, range(300))]
        if "correo" in field.name and field.type == pa.string():
            return [
                *EMAIL_ADDRESSES,
                "Sin.Correo@example.org",
                *(f"p{n}@example.org" for n in range(60)),
            ]
        if pa.types.is_integer(field.type):
            return list(range(-1, count))
        values_by_type = {
            "string": [*TEXTS, *["plain"] * 20, "long " * 8000 + "?"],
            "double": [
                0.0,
                -0.0,
                1.5,
                -999.0,
                0.1,
                7.25,
                float("nan"),
                float("inf"),
                float("-inf"),
            ],
            "decimal128(12, 2)": [
                Decimal("0.00"),
                Decimal("-0.10"),
                Decimal("9999999999.99"),
            ],
            "bool": [True, False],
            "binary": [b"", b"?", b"\xff", b"\xfe"],
            "date32[day]": [
                date(1, 1, 1),
                date(1582, 10, 10),
                date(2024, 3, 10),
                date(9999, 12, 31),
            ],
            "timestamp[us]": TIMESTAMPS,
        }
        return values_by_type.get(str(field.type), [[], [None], [1.0]])

    columns = [
        (field.name, get_candidate_values(field), rng.choice([0, 0.1, 0.1, 0.2]))
        for field in schema
    ]
    return [
        {
            name: _random_value_or_null(rng, values, null_rate)
            for name, values, null_rate in columns
        }
        for _ in range(count)
    ]


def _generate_legacy_schema(rng: random.Random) -> dict[str, list[dict]]:
    layouts = {
        table: ["ID", *rng.sample(list(COLUMNS)[1:], rng.randint(0, 14))]
        for table in TABLES
    }
    layouts.update(T0=[], T1=["MANDATARIO_XML"], T2=list(COLUMNS))
    rows_by_table = {}
    for table, layout in layouts.items():
        null_rates = [
            0.03 if name == "ID" else rng.choice([0, 0, 0.2, 1]) for name in layout
        ]
        count = (
            400 if table == "HUB" else rng.choice([0, 1, 2, 3, 8, 8, 12, 12, 99, 100])
        )
        full_rows = [
            [
                _random_value_or_null(rng, COLUMNS[c][1], rate)
                for c, rate in zip(layout, null_rates)
            ]
            for _ in range(count)
        ]
        rows_by_table[table] = [
            rng.choice([cells] * 8 + [cells[:-1], [*cells, "extra?"]])
            for cells in full_rows
        ]
    for table in TABLES[:12]:
        for suffix in rng.sample(["_BK2024", "_BK2025", "_BK202", "_BK2024_BK2025"], 2):
            layouts[table + suffix] = rng.choice(
                [layouts[table]] * 3 + [layouts[table][:-1], layouts[table][::-1], []]
            )
            rows_by_table[table + suffix] = rng.choice(
                [rows_by_table[table]] * 2
                + [rows_by_table[table][1:] + rows_by_table[table][1:2]]
            )

    rows = [
        (table, cells)
        for table, table_rows in rows_by_table.items()
        for cells in table_rows
    ]
    row_ids = rng.sample(range(-(10**12), 10**12), len(rows))
    owner_table_pairs = [
        (owner, table) for table in layouts for owner in ("LEGADO", "OTRO")
    ]
    columns = [
        {
            "owner_name": owner,
            "table_name": table,
            "column_id": position + (table == "T3" and position > 1),
            "column_name": name,
            "data_type": (
                COLUMNS[name][0] if rng.random() < 0.85 else rng.choice(UNUSUAL_TYPES)
            ),
            "data_length": 10,
            "nullable": rng.choice("YYN"),
        }
        for owner, table in owner_table_pairs
        for position, name in enumerate(layouts[table], 1)
    ]
    columns.append(
        {
            **columns[0],
            "owner_name": "EMPLEO",
            "table_name": "VACANCIES",
            "column_name": "TITULO",
        }
    )
    tables = [
        {
            "owner_name": owner,
            "table_name": table,
            "num_rows": _random_value_or_null(
                rng,
                [
                    len(rows_by_table[table]),
                    -1,
                    0,
                    89,
                    90,
                    110,
                    111,
                    10**6,
                    10**6 + 1,
                    10**15,
                ],
            ),
            "avg_row_len": _random_value_or_null(rng, [0, 77, 2**14, 2**17, 10**9]),
            "last_analyzed": _random_value_or_null(rng, TIMESTAMPS),
        }
        for owner, table in owner_table_pairs
        if (owner, table) != ("LEGADO", "T4")
    ]
    return {
        "source_rows": [
            {"row_id": i, "table_name": table, "cells": cells}
            for i, (table, cells) in zip(row_ids, rows)
        ],
        "dict_tables": tables,
        "dict_columns": columns,
        **_generate_constraints(rng, layouts),
    }


def _generate_constraints(
    rng: random.Random, layouts: dict[str, list[str]]
) -> dict[str, list[dict]]:
    constraints, constraint_columns = [], []
    for owner in ("LEGADO", "OTRO"):
        for table_idx, table in enumerate(TABLES):
            keys = [name for name in layouts[table] if COLUMNS[name][1] is KEYS]
            for constraint_idx, kind in enumerate(
                [rng.choice("PPPU"), *rng.choices("PRRRRUCV", k=rng.randint(0, 3))]
            ):
                constraint_key = {
                    "owner_name": owner,
                    "constraint_name": f"K{table_idx}_{constraint_idx}",
                }
                parent = f"K{rng.randint(max(table_idx - 4, 0), table_idx + 1)}_{rng.choice('00001')}"
                fk_reference = {
                    "r_owner": rng.choice(["LEGADO"] * 9 + ["OTRO"]),
                    "r_constraint_name": parent,
                }
                constraint = {
                    **constraint_key,
                    "table_name": table,
                    "constraint_type": kind,
                }
                constraints.append(
                    {**constraint, **fk_reference} if kind == "R" else constraint
                )
                names = rng.choice(
                    [keys[:1]] * 3
                    + [keys[-1:]] * 3
                    + [keys[:2], layouts[table][-2:], ["GHOST"], []]
                )
                for position, name in enumerate(reversed(names), 1):
                    constraint_columns.append(
                        {
                            **constraint_key,
                            "column_name": name,
                            "col_position": _random_value_or_null(rng, [position]),
                        }
                    )
    return {
        "dict_constraints": constraints,
        "dict_constraint_columns": constraint_columns,
    }


def _generate_catalogs_and_lists(rng: random.Random) -> dict[str, list[dict]]:
    names = [*TABLES, "HUB_BK2025", "DROPPED"]
    fractions = {"normal": 0.9, "masivas": 0.6}
    sampled = [
        (catalog, table)
        for catalog in fractions
        for table in names
        if rng.random() < fractions[catalog]
    ]
    entries = [
        {
            "entry_id": entry_id,
            "catalog_name": catalog,
            "tabla": table,
            "descripcion": _random_value_or_null(rng, ["kept by hand"]),
            "destino_sugerido": _random_value_or_null(
                rng, ["POSTGRESQL", "POSTGRESQL", "MONGODB", "MONGODB", "mongodb"]
            ),
            "sensible": _random_value_or_null(rng, [True, False, False, False, False]),
            "not_null": _random_value_or_null(
                rng,
                [
                    rng.choices(
                        [*COLUMNS, "ID", "ID", "GHOST", None], k=rng.randint(0, 5)
                    )
                ],
            ),
        }
        for entry_id, (catalog, table) in zip(
            rng.sample(range(1000), len(sampled)), sampled
        )
    ]
    templates = [
        "{}",
        "{}",
        "{}",
        f"\t{{}}{NBSP}",
        "{} | x|y",
        " ---{}",
        "table_name {}",
        "| {}",
        "",
        "NEW_{}",
    ]
    lines = [
        {
            "line_id": line_id,
            "list_name": rng.choice(["tablas", "relaciones", "sensibles"]),
            "line_text": rng.choice(templates).format(rng.choice(names)),
        }
        for line_id in rng.sample(range(10**9), 250)
    ]
    return {"catalog_entries": entries, "table_lists": lines}


def _generate_logs(rng: random.Random) -> list[dict]:
    def generate_line(index: int) -> str:
        normal_ts = f"2026-03-08 {1 + index // 150:02d}:{index // 3 % 50:02d}:{index % 3:02d},{rng.choice('05')}00"
        edge_case_ts = [
            "2026-02-30 10:00:00,000",
            normal_ts.replace(",", "."),
            "2026-01-01 00:00:00,000",
        ]
        timestamp = rng.choice([normal_ts] * 12 + edge_case_ts)
        prefix = rng.choice(
            [f"{timestamp} [INFO] "] * 12 + [f"{timestamp} [info] ", ""]
        )
        message = rng.choice(LOG_MESSAGES * 4 + ["RESUMEN FINAL", "FALLO CRÍTICO"])
        return prefix + message.format(
            table=rng.choice(TABLES), n=rng.choice([0, 3, 7, 50, "007", 10**18, 10**19])
        )

    line_counts = {
        "long.log": 600,
        "a b+c%20ñ:[1].log": 60,
        "007": 30,
        "_x.gz": 10,
        "one.log": 1,
    }
    return [
        {"log_file": name, "line_no": 3 * index - 5, "line_text": generate_line(index)}
        for name, line_count in line_counts.items()
        for index in range(line_count)
    ]


def _generate_inventory_files(rng: random.Random) -> list[dict]:
    def generate_summary(table: str) -> dict:
        return {
            "tabla": _random_value_or_null(rng, [table] * 5 + ["HUB"]),
            "total_filas_oracle": _random_value_or_null(rng, [0, 1, 8, 12]),
            "filas_con_error": _random_value_or_null(
                rng, [-1, 0, 5, 5, 5, 9, 9, 2**62]
            ),
            "sensible": _random_value_or_null(rng, ["SI", "si", "NO", "NO"]),
            "indice_calidad": _random_value_or_null(rng, ["50.00%"]),
        }

    def generate_column_detail() -> dict:
        types = ["int64", "INT64", "", FACE, WIDE_Z]
        fields = {
            "columna": ["ID", "id"],
            "tipo_oracle": [None, *types],
            "tipo_oracle_pandas": types,
        }
        fields.update(
            sugerencia_postgres=["TEXT", "TEXT "], sugerencia_mongodb=["String"]
        )
        return {
            name: _random_value_or_null(rng, values) for name, values in fields.items()
        }

    templates = [
        "INVENTARIO_{}.xlsx",
        "INVENTARIO_{} (2).xlsx",
        "~$INVENTARIO_{}.xlsx",
        "INVENTARIO_{}.XLSX",
    ]
    return [
        {
            "folder": folder,
            "file_name": template.format(table),
            "modified_at": rng.choice(
                [datetime(2026, 4, 14, 23, 59, 59, 999_999), datetime(2026, 4, 15)]
            ),
            "analisis_tecnico": _random_value_or_null(rng, [generate_summary(table)]),
            "detalle_columnas": _random_value_or_null(
                rng,
                [
                    [
                        _random_value_or_null(rng, [generate_column_detail()])
                        for _ in range(rng.randint(0, 3))
                    ]
                ],
            ),
        }
        for folder in ("normal", "masivas")
        for table in (*TABLES, "")
        for template in templates
        if rng.random() < 0.5
    ]
