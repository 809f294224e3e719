"""Run NumPy kernels over DataFrames in bounded memory and attach their results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from landfall.functions.columns import column, unique_column_name
from landfall.llm.arrays import lengths_to_offsets
from landfall.operators.skew import HotKeys
from landfall.runtime import fits_broadcast, task_count

# A kernel's working arrays are tens of times larger than its input text.
SLICE_BYTES = 512 * 1024
# Duplicates of a row are distributed across tasks in batches of this size.
_LOT_ROWS = 10_000


def iter_batch_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a text or list array with about ``size`` bytes or elements each. Rows are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    split_points = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    return (slice(start, stop) for start, stop in pairwise(split_points))


def vectorised_udf(
    kernel: Callable[..., pa.Array | Mapping],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF, batching its inputs by ``iter_batch_slices`` of the first column.

    The kernel returns one value per row, as an array or, for a struct, a mapping of field names to arrays.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(result: pa.Array | Mapping) -> pa.Array:
        if isinstance(result, Mapping):
            names = [field.name for field in arrow_type]
            result = pa.StructArray.from_arrays([result[name] for name in names], names)
        return result.cast(arrow_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = [
            cast_result(kernel(*(values[rows] for values in columns)))
            for rows in iter_batch_slices(columns[0], slice_size)
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], arrow_type)

    return F.arrow_udf(evaluate, spark_type)


def text_column(name: str) -> Column:
    """Cast the column ``name`` to string, even if it holds only untyped nulls."""
    return column(name).cast("string")


def valid_utf8_column(name: str) -> Column:
    """Like ``text_column``, but replace invalid UTF-8 with U+FFFD for kernels that decode the text."""
    return F.make_valid_utf8(text_column(name))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``rows``, replacing columns of the same name.

    The struct is evaluated once per row, regardless of downstream projections or filters on its fields.
    """
    expanded = rows.select("*", F.inline(F.array(struct)))
    new_cols = expanded.columns[len(rows.columns) :]
    drop_col = unique_column_name(expanded, "replaced")
    new_cols_lower = {name.lower() for name in new_cols}
    return expanded.toDF(
        *(
            drop_col if name.lower() in new_cols_lower else name
            for name in rows.columns
        ),
        *new_cols,
    ).drop(drop_col)


def row_key(key: str, text: str) -> Column:
    """Build a document join key that handles null or duplicate IDs. Only rows with equal ID and text share it."""
    return F.struct(
        F.xxhash64(column(key), text_column(text)).alias("digest"),
        column(key).alias("id"),
    )


def has_duplicate_keys(rows: DataFrame, key: str) -> bool:
    """Return whether any ``key`` value, including null, is duplicated. Scans that column once."""
    return not rows.groupBy(key).count().where(F.col("count") > 1).isEmpty()


def with_duplicate_index(rows: DataFrame, key: str) -> DataFrame:
    """Add ``copy``, a zero-based index among identical rows, so hash partitioning spreads them across tasks.

    If ``key`` is unique, this costs one scan of that column. Otherwise duplicates are counted in each
    task before the shuffle, then expanded again in parallel across many tasks.
    """
    first_index = F.lit(0).cast("long")
    if not has_duplicate_keys(rows, key):
        return rows.withColumn("copy", first_index)
    row_counts = rows.groupBy(rows.columns).count()
    batches = row_counts.withColumn(
        "lot", F.explode(F.sequence(first_index, F.col("count") - 1, F.lit(_LOT_ROWS)))
    )
    overflow_batches = batches.where(F.col("lot") > 0).repartition(
        task_count(rows), key, "lot"
    )
    duplicate_indices = F.sequence(
        "lot", F.least(F.col("lot") + _LOT_ROWS, "count") - 1
    )
    return (
        batches.where(F.col("lot") == 0)
        .union(overflow_batches)
        .select(*rows.columns, F.explode(duplicate_indices).alias("copy"))
    )


def compress_text(text: Column) -> Column:
    """Compress ``text`` with zstd to about 60% of its size under Spark's shuffle compression. Null becomes empty."""

    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            map(compressor.compress, texts.fill_null("").cast(pa.binary()).to_pylist()),
            pa.binary(),
        )

    return vectorised_udf(compress, "binary")(text)


def decompress_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Decompress the output of ``compress_text`` inside a task."""
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()), pa.binary()
    ).view(pa.string())


def sum_vectors(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``kernel`` to batches of ``rows`` and sum the resulting vectors of length ``size``.

    Each task computes a partial sum over ``iter_batch_slices`` of the first column, and Spark aggregates them.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (
            kernel(batch[row_slice]).ravel()
            for batch in batches
            for row_slice in iter_batch_slices(batch.column(0))
        )
        total = sum(vectors, np.zeros(size))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": total[nonzero_indices]}
        )

    sums = (
        rows.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
        .toArrow()
    )
    result = np.zeros(size)
    result[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return result


def join_findings(
    docs: DataFrame, findings: DataFrame, key: str, text: str
) -> tuple[DataFrame, str]:
    """Left-join the ``found`` column of ``findings`` onto ``docs``.

    ``findings`` must be unique on ``document``, which holds the ``row_key``. Returns the joined
    DataFrame and the name of the new column, which is null for unmatched rows. Heavily duplicated
    rows are salted to avoid skew. Texts are scanned for such rows only if some ``key`` is hot.
    """
    join_key = unique_column_name(docs, "document")
    findings_col = unique_column_name(docs, "found")
    findings = findings.select(
        F.col("document").alias(join_key), F.col("found").alias(findings_col)
    )
    keyed_docs = docs.withColumn(join_key, row_key(key, text))
    salt_cols = []
    if not fits_broadcast(findings) and HotKeys.find(docs, [key]):
        keyed_docs, findings, salt_cols = HotKeys.find(keyed_docs, [join_key]).salt(
            keyed_docs, findings, has_copies=True
        )
    return (
        keyed_docs.join(findings, [join_key, *salt_cols], "left").drop(
            join_key, *salt_cols
        ),
        findings_col,
    )
