"""Map MySQL column types to Spark types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import lower_case, map_lookup
from landfall.functions.widening import MAX_DECIMAL_DIGITS

# Spark type for each MySQL base type name.
SIGNED_TYPES = {
    "tinyint": "tinyint",
    "smallint": "smallint",
    "mediumint": "int",
    "int": "int",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
    "datetime": "timestamp",
    "timestamp": "timestamp",
    "time": "timestamp",
    "char": "string",
    "varchar": "string",
    "enum": "string",
    "json": "string",
    "bit": "binary",
}
# Integer types that need the next wider type when unsigned.
UNSIGNED_TYPES = {
    "tinyint": "smallint",
    "smallint": "int",
    "int": "bigint",
    "bigint": "decimal(20,0)",
}

_DECIMAL = r"\Adecimal\(([0-9]{1,2}),([0-9]{1,2})\)"


def map_mysql_type(column_type: Column) -> dict[str, Column]:
    """Return the Spark type as ``landed_type`` and a ``verdict`` of ok, lossy (precision loss) or unknown."""
    mysql_type = lower_case(column_type)
    base_type = F.regexp_extract(mysql_type, r"\A[a-z]*", 0)
    precision, scale = (
        F.regexp_extract(mysql_type, _DECIMAL, group).try_cast("int")
        for group in (1, 2)
    )
    excess_digits = F.greatest(precision - MAX_DECIMAL_DIGITS, F.lit(0))
    decimal = F.format_string(
        "decimal(%d,%d)",
        precision - excess_digits,
        F.greatest(scale - excess_digits, F.lit(0)),
    )
    spark_type = F.coalesce(
        F.when(mysql_type == "bit(1)", "boolean"),
        F.when(
            mysql_type.contains("unsigned"),
            map_lookup(base_type, UNSIGNED_TYPES, "string"),
        ),
        map_lookup(base_type, SIGNED_TYPES, "string"),
        F.when(base_type.endswith("text"), "string"),
        F.when(base_type.endswith("blob") | base_type.endswith("binary"), "binary"),
        F.when(precision.isNotNull(), decimal),
    )
    return {
        "landed_type": spark_type,
        "verdict": F.when(spark_type.isNull(), "unknown")
        .when(excess_digits > 0, "lossy")
        .otherwise("ok"),
    }
