"""Estimates of in-memory row size, which cannot be inferred from compressed file sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tamiz.functions.names import column

# Fixed-width slot per field; string, binary and nested values add their variable-length data.
SLOT_BYTES = 8


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of each row of a DataFrame with the given schema."""
    return sum(
        (_estimate_value_bytes(column(field.name), field.dataType) for field in schema),
        _slot_bytes_literal(),
    )


def _slot_bytes_literal() -> Column:
    return F.lit(SLOT_BYTES).cast("bigint")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case StructType():
            data_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                _slot_bytes_literal(),
            )
        case ArrayType():
            data_bytes = F.aggregate(
                value,
                _slot_bytes_literal(),
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            )
        case MapType():
            keys_type = ArrayType(data_type.keyType)
            values_type = ArrayType(data_type.valueType)
            data_bytes = _estimate_value_bytes(
                F.map_keys(value), keys_type
            ) + _estimate_value_bytes(F.map_values(value), values_type)
        case _:
            return SLOT_BYTES
    return SLOT_BYTES + F.coalesce(data_bytes, F.lit(0))
