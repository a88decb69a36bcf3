"""Tests for resolving key columns from a large data dictionary. All tables are synthetic."""

from tamiz.operators.constraints import resolve_key_column_ids, get_local_foreign_keys
from tamiz.operators.orphans import count_orphans
from tamiz.runtime.scratch import materialize
from tests.building import as_dict, explain_plan, make_source_schema


def test_data_dictionary_is_not_broadcast_even_when_small_on_disk(spark):
    tables = {
        "SHOP": ("ID_SHOP", [["1"]]),
        "SALE": ("AMOUNT ID_SHOP", [["9", "1"], ["9", "2"], ["9", "2"]]),
    }
    schema = make_source_schema(
        spark, tables, {"SHOP": "ID_SHOP"}, [("SALE", "ID_SHOP", "SHOP")]
    )
    schema.columns, schema.constraint_columns = materialize(
        schema.columns
    ), materialize(schema.constraint_columns)
    key_columns = resolve_key_column_ids(schema, get_local_foreign_keys(schema))
    orphans = count_orphans(schema)
    assert as_dict(key_columns, "constraint_name", "column_ids") == {
        "FK_SALE_ID_SHOP": [2]
    }
    assert [tuple(row) for row in orphans.collect()] == [
        ("FK_SALE_ID_SHOP", "SALE", "SHOP", 3, 2, 1)
    ]
    assert "Broadcast" not in explain_plan(key_columns)
