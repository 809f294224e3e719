"""Type widening for schema evolution: find the narrowest schema that fits every version of a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

MAX_DECIMAL_DIGITS = 38

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def common_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, keeping columns in order of first appearance. Names are case-insensitive, as in Spark."""
    fields_by_name: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing = fields_by_name.get(field.name.lower(), field)
            fields_by_name[field.name.lower()] = StructField(
                existing.name, wider_type(existing.dataType, field.dataType)
            )
    return StructType(list(fields_by_name.values()))


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type, falling back to string for incompatible types or decimal precision above 38."""
    if left == right:
        return left
    if left in _INTEGER_DIGITS and right in _INTEGER_DIGITS:
        return max(left, right, key=_INTEGER_DIGITS.get)
    if not (isinstance(left, NumericType) and isinstance(right, NumericType)):
        return StringType()
    decimal_types = [_as_decimal(left), _as_decimal(right)]
    if None in decimal_types:
        return DoubleType()
    scale = max(decimal.scale for decimal in decimal_types)
    precision = (
        max(decimal.precision - decimal.scale for decimal in decimal_types) + scale
    )
    return (
        DecimalType(precision, scale)
        if precision <= MAX_DECIMAL_DIGITS
        else StringType()
    )


def is_integral_type(data_type: DataType) -> bool:
    """Return whether the type holds only integers. This includes decimal(20,0), used for unsigned BIGINT."""
    decimal_type = _as_decimal(data_type)
    return decimal_type is not None and decimal_type.scale == 0


def _as_decimal(data_type: DataType) -> DecimalType | None:
    if data_type in _INTEGER_DIGITS:
        return DecimalType(_INTEGER_DIGITS[data_type], 0)
    return data_type if isinstance(data_type, DecimalType) else None
