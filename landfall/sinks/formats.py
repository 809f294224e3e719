"""File formats for landed data, each with matching read and write options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from landfall.functions.columns import column
from landfall.sinks.storage import escape_glob

# Characters that CSV readers treat specially even inside quotes. The escape character (%) must come first.
_TEXT_ESCAPES = {
    "%": "%25",
    "\\": "%5C",
    "\r": "%0D",
    "\n": "%0A",
    "\0": "%00",
    "\ufeff": "%EF%BB%BF",
}


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_parquet(self) -> bool:
        return self.name == "parquet"

    def with_options(self, **options: str) -> FileFormat:
        """Return a copy with extra Spark options, such as ``compression`` or ``sep``, for both reads and writes."""
        return type(self)(
            self.name,
            {**self.write_options, **options},
            {**self.read_options, **options},
        )

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new ``path``. Overwrites are handled by ``Lake``."""
        df.write.format(self.name).options(**self.write_options).partitionBy(
            *partition_by
        ).save(path)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        reader = spark.read.format(self.name).options(**self.read_options, **options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load([escape_glob(path) for path in paths])


class LosslessCsv(FileFormat):
    """A CSV format that round-trips every value exactly.

    Binary values are hex-encoded. In strings, line breaks and backslashes are percent-encoded,
    so no value collides with the null marker and each record is one line. This also makes
    large files splittable across tasks, unlike multiline CSV.
    """

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        encoded_cols = [
            column(f.name) if f.name in partition_by else _encode(f) for f in df.schema
        ]
        super().write(df.select(encoded_cols), path, partition_by)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        if schema is None:
            raise ValueError("lossless CSV is read with the schema of the table")
        encoded_fields = [
            StructField(f.name, StringType()) if f.dataType == BinaryType() else f
            for f in schema
        ]
        return (
            super()
            .read(spark, paths, StructType(encoded_fields), **options)
            .select([_decode(f) for f in schema])
        )


def _encode(struct_field: StructField) -> Column:
    expr = column(struct_field.name)
    if isinstance(struct_field.dataType, BinaryType):
        expr = F.hex(expr)
    elif isinstance(struct_field.dataType, StringType):
        for character, escape in _TEXT_ESCAPES.items():
            expr = F.replace(expr, F.lit(character), F.lit(escape))
    return expr.alias(struct_field.name)


def _decode(struct_field: StructField) -> Column:
    expr = column(struct_field.name)
    if isinstance(struct_field.dataType, BinaryType):
        expr = F.unhex(expr)
    elif isinstance(struct_field.dataType, StringType):
        for character, escape in reversed(_TEXT_ESCAPES.items()):
            expr = F.replace(expr, F.lit(escape), F.lit(character))
    return expr.alias(struct_field.name)


PARQUET = FileFormat("parquet")

# Spark's default CSV with a header. It trims strings and truncates timestamps to milliseconds.
CSV = FileFormat(
    "csv",
    # Multiline CSV is not splittable, so cap the records per file to limit how much one task must read.
    write_options={"header": "true", "timeZone": "UTC", "maxRecordsPerFile": "1000000"},
    # By default Spark reads "" as null. Use a space as the null marker, since no trimmed string can match it.
    read_options={
        "header": "true",
        "timeZone": "UTC",
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": " ",
    },
)

_EXACT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Portable CSV (RFC 4180) that preserves whitespace and microseconds. The literal string \N is read as null.
STANDARD_CSV = FileFormat(
    "csv",
    {**_EXACT_OPTIONS, "maxRecordsPerFile": "1000000"},
    {**_EXACT_OPTIONS, "multiLine": "true", "lineSep": "\n"},
)

_LOSSLESS_OPTIONS = {**_EXACT_OPTIONS, "quoteAll": "true"}
LOSSLESS_CSV = LosslessCsv(
    "csv", _LOSSLESS_OPTIONS, {**_LOSSLESS_OPTIONS, "mode": "FAILFAST"}
)


def get_file_format(name: str) -> FileFormat:
    """Look up a file format by case-insensitive name: ``parquet`` or ``csv``."""
    try:
        return {"parquet": PARQUET, "csv": CSV}[name.lower()]
    except KeyError:
        raise ValueError(
            f"the format must be 'parquet' or 'csv', not {name!r}"
        ) from None
