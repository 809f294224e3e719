"""General-purpose column expression helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exactly the characters that ``str.strip`` removes, so settings parse the same in Python and Spark.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name. Source column names may contain dots and backticks."""
    return F.col(quoted(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name``, which must be lowercase, with underscores until no column of ``df`` collides with it."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def struct_of_columns(names: Sequence[str]) -> Column:
    """Combine the named columns into a struct. Struct comparisons treat null fields as equal."""
    return F.struct(*map(column, names))


def map_lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up ``key`` in ``mapping``, returning null if absent. The map is inlined as a literal to avoid a join."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string, {value_type}>"), key
    )


def once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once.

    Inside a conditional, Spark would otherwise re-evaluate the expression for every reference.
    """
    return F.get(F.transform(F.array(expr), func), 0)


def optimizer_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that the optimizer does not inline it into downstream filters and joins."""
    return F.explode(F.array(expr))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "int"
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts as decimal(38,2) to avoid overflow on large row counts."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast("decimal(28,2)"))


def lower_case(text: Column) -> Column:
    """Lowercase ``text``. An ASCII fast path avoids the Unicode tables, which take the JVM seconds to load."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def table_list(text: Column) -> Column:
    """Parse a comma-separated list into distinct, trimmed, non-empty names. Null yields an empty array."""
    entries = F.split(F.coalesce(text, F.lit("")), ",")
    names = F.transform(entries, lambda entry: F.btrim(entry, F.lit(WHITE_SPACE)))
    return F.array_distinct(F.array_remove(names, ""))


def is_in_hash_sample(key_columns: Sequence[str], fraction: float) -> Column:
    """Return true for about ``fraction`` of keys. Sampling is deterministic and depends only on the key's hash."""
    return F.shiftrightunsigned(F.xxhash64(*map(column, key_columns)), 11) < int(
        fraction * 2**53
    )
