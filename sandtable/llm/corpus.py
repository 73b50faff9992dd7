"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sandtable.llm.texts import SLICE_BYTES, iter_slices
from sandtable.session import overriding
from sandtable.sources.filesystem import Folder, escape_glob
from sandtable.sources.scratch import materialize, new_scratch_path, temporary
from sandtable.sources.store import BLOB_PARQUET

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILTER_WORDS = 1 << 20
_MAX_KEYS_PER_WORD = 16
_MAX_BITMAP_WORDS = 1 << 22
_MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64
# Spark reads thousands of rows per batch, so the row group size is what bounds reader memory.
_LARGE_ROW_WRITE_OPTIONS = BLOB_PARQUET | {"parquet.block.size": str(16 << 20)}


def utf8_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    df = docs.select(F.col("doc_id").cast("long"), utf8_text().alias("text"))
    return df.filter(F.col("doc_id").isNotNull())


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, fields)
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def annotate(
    docs: DataFrame,
    annotator: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``annotator`` computes from ``text``, without a shuffle."""
    fields = StructType.fromDDL(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_slices(texts, slice_bytes):
                yield pa.StructArray.from_arrays(
                    annotator(texts[text_slice]), fields.names
                )

    # The optimizer would re-evaluate a deterministic UDF for each filter on its result.
    return with_struct_fields(
        docs, F.arrow_udf(annotate_batches, fields).asNondeterministic()(utf8_text())
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


@contextmanager
def successive(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints iteration state, whose rows may be megabytes each.

    Each call deletes the previous checkpoint. The last is deleted when the ``with`` block exits.
    """
    paths = []

    def checkpoint(df: DataFrame) -> DataFrame:
        paths.append(new_scratch_path(spark, "step"))
        df.write.save(paths[-1], **_LARGE_ROW_WRITE_OPTIONS)
        if len(paths) > 1:
            Folder(spark, paths.pop(0)).remove()
        return spark.read.schema(df.schema).parquet(escape_glob(paths[0]))

    try:
        yield checkpoint
    finally:
        for path in paths:
            Folder(spark, path).remove()


def cleanup_intermediates(keep_last: bool) -> Callable[[Callable], Callable]:
    """Decorate a DataFrame function to delete its materialized intermediates when it returns.

    Set ``keep_last`` when the function's result is the last DataFrame it materializes.
    """

    def decorator(func: Callable) -> Callable:
        @wraps(func)
        def wrapper(df: DataFrame, *args, **kwargs):
            with temporary(df.sparkSession, keep_last):
                return func(df, *args, **kwargs)

        return wrapper

    return decorator


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_col`` may be in ``keys_df`` and rows where it is not.

    This avoids shuffling most texts in a selective join. Membership is tested with a blocked Bloom
    filter of at most 2^20 words. If there are too many keys for the filter, the second DataFrame
    contains only rows with null keys. ``keys_df`` is read more than once, so materialize it first.
    """
    num_keys = keys_df.count()
    if num_keys > _MAX_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return df.filter(F.col(key_col).isNotNull()), df.filter(F.col(key_col).isNull())
    key_hash = F.xxhash64(F.col(key_col).cast(keys_df.schema[key_col].dataType))
    word_index = F.pmod(
        F.shiftright(key_hash, 18), F.lit(min(num_keys // 4 + 1, _MAX_FILTER_WORDS))
    )
    mask = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    may_match = (
        (word_index == F.col(index_col))
        & (F.col(bits_col).bitwiseAND(mask) == mask)
        & F.col(key_col).isNotNull()
    )
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def bitmap_join(
    df: DataFrame, keys_df: DataFrame, key_col: str, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join on a column of row ids, such as ``monotonically_increasing_id``.

    The keys are packed into a bitmap of 64-bit words. A bitmap of up to 2^22 words is broadcast to
    avoid shuffling ``df``; a larger one falls back to a shuffle join.
    """
    word_index = F.shiftright(key_col, 6)
    bit_index = F.col(key_col).bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    index_col = temp_column_name()
    bits_col = temp_column_name()
    bitmap_df = settle(
        keys_df.groupBy(word_index.alias(index_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    if bitmap_df.count() <= _MAX_BITMAP_WORDS:
        bitmap_df = F.broadcast(bitmap_df)
    return df.join(
        bitmap_df,
        (word_index == F.col(index_col)) & (F.col(bits_col).bitwiseAND(mask) != 0),
        how,
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialized annotations (numeric arrays) on ``doc_id``, shuffling few texts if any.

    The annotations are broadcast if their estimated size is under 32 MB. Otherwise only documents
    that may have a match are shuffled.
    """
    join_key = temp_column_name()
    array_cols = annotations.drop("doc_id").columns
    size_bytes = annotations.agg(
        F.sum(sum(F.size(name) * 8 for name in array_cols) + _ROW_BYTES)
    ).first()[0]
    renamed_df = annotations.withColumnRenamed("doc_id", join_key)
    condition = F.col("doc_id") == F.col(join_key)
    if (size_bytes or 0) < _MAX_BROADCAST_BYTES:
        return docs.join(F.broadcast(renamed_df), condition, how).drop(join_key)
    candidates_df, unmatched_df = split_by_keys(docs, annotations, "doc_id")
    joined_df = candidates_df.join(renamed_df, condition, how).drop(join_key)
    if how == "inner":
        return joined_df
    return joined_df.union(unmatched_df.select("*", *[F.lit(None) for _ in array_cols]))


def keep_representatives(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per ``kept`` duplicate and all unlisted documents.

    ``duplicates`` lists the ``doc_id`` of each document that has a copy or a repeated row.
    """
    duplicates = settle(duplicates.groupBy("doc_id").agg(F.max("kept").alias("kept")))
    candidates_df, unmatched_df = split_by_keys(docs, duplicates, "doc_id")
    packed_df = candidates_df.select("doc_id", F.struct("*").alias("row"))
    retained_df = packed_df.join(
        duplicates.filter(~F.col("kept")), "doc_id", "left_anti"
    )
    return unmatched_df.union(retained_df.dropDuplicates(["doc_id"]).select("row.*"))
