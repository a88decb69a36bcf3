"""Tests for row validation rules on typed tables. Email addresses and corrupt text are synthetic."""

import pytest

from tamiz.operators.row_rules import REASON_COLUMN, TableRules, classify
from tamiz.operators.sanitize import sanitize_table
from tests.building import make_df


def reasons(df, **rules):
    return [
        row[REASON_COLUMN]
        for row in classify(df, TableRules(**rules)).orderBy("place").collect()
    ]


def test_rejection_reasons_have_fixed_order(spark):
    rows = [
        (1, 1, "a@b.co", "ok"),
        (2, 1, "bad", "why?"),
        (3, None, None, None),
        (4, None, "A@B.C", ""),
        (5, 4, "", ""),
    ]
    df = make_df(spark, "place int, id int, MAIL_CORREO string, NOTE string", rows)
    assert reasons(df, key=["id"], mandatory=["NOTE"]) == [
        "DUPLICADO_EN_PK_id | ",
        "DUPLICADO_EN_PK_id | CARACTER_CORRUPTO_EN_NOTE | FORMATO_EMAIL_INVALIDO_EN_MAIL_CORREO | ",
        "DUPLICADO_EN_PK_id | NULO_EN_CAMPO_OBLIGATORIO_NOTE | ",
        "DUPLICADO_EN_PK_id | FORMATO_EMAIL_INVALIDO_EN_MAIL_CORREO | ",
        "FORMATO_EMAIL_INVALIDO_EN_MAIL_CORREO | ",
    ]


def test_duplicate_check_uses_full_sanitized_composite_key(spark):
    df = make_df(
        spark, "place int, a int, b string", [(1, 1, "x"), (2, 2, "x"), (3, 2, "x\x01")]
    )
    assert reasons(df, key=["a", "b"]) == [
        "",
        "DUPLICADO_EN_PK_a+b | ",
        "DUPLICADO_EN_PK_a+b | ",
    ]


def test_skips_heavy_unknown_and_case_mismatched_columns(spark):
    df = make_df(
        spark,
        "place int, FILE_ID string, name string",
        [(1, "?", None), (2, "?", None)],
    )
    assert reasons(df, key=["FILE_ID"], mandatory=["NAME", "missing"]) == ["", ""]


def test_handles_special_column_names_nan_and_nested_strings(spark):
    df = make_df(
        spark,
        "place int, `a.b$` double, `t ags` array<string>",
        [(1, float("nan"), ["x?"]), (2, 0.0, [])],
    )
    expected = ["NULO_EN_CAMPO_OBLIGATORIO_a.b$ | CARACTER_CORRUPTO_EN_t ags | ", ""]
    assert reasons(df, key=["a.b$"], mandatory=["a.b$"]) == expected


def test_rejects_existing_reason_column(spark):
    with pytest.raises(ValueError, match=REASON_COLUMN):
        classify(make_df(spark, "REJECTION_REASON string", []), TableRules())


def test_logs_dropped_binary_columns(spark, caplog):
    sanitize_table(make_df(spark, "id int, photo binary", []))
    assert "photo" in caplog.text
