"""Read the platform's raw landed files into the input table schemas.

A data folder may contain these directory trees instead of the Parquet tables::

    objects/BUCKET/KEY                      the object store, with manifests and metadata
    access_logs/EXPERIMENT/FILE             proxy logs
    csv_logs/HOST/.../FILE.csv              sender and collector logs
    service_polls/EXPERIMENT/ENDPOINT/FILE  one monitoring endpoint response per file

Access logs are read with Spark's text source, which skips files whose base names start with ``.``
or ``_``. All other readers include every file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.operators.hints import with_pushdown_barrier
from sandtable.operators.ordered import add_global_row_number
from sandtable.sources import json_lists
from sandtable.sources.filesystem import escape_glob
from sandtable.sources.schemas import ENTRY_DATA_SCHEMA, ENTRY_DATA_JSON_SCHEMA
from sandtable.sources.trees import FileTree, repartition_by_size

MANIFEST_FILE = "manifest.json"
METADATA_FILE = "exercise-metadata.json"

_ENTRY_SCHEMA = f"struct<id:string, data:{ENTRY_DATA_JSON_SCHEMA}>"


def _file_path() -> Column:
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _read_text_files(tree: FileTree, files_df: DataFrame) -> DataFrame:
    return repartition_by_size(files_df, "key").withColumn(
        "text", tree.content(F.col("key")).cast("string")
    )


def _to_lake_objects(files_df: DataFrame, content: Column) -> DataFrame:
    key = F.col("object_key")
    is_catalog_file = key.isin(
        f"{keys.EXERCISES}/{MANIFEST_FILE}", f"{keys.STAGING}/{MANIFEST_FILE}"
    ) | key.eqNullSafe(keys.path(keys.EXERCISES, keys.segment(key, 1), METADATA_FILE))
    objects_df = files_df.filter(F.col("key").contains("/")).select(
        F.get(F.split("key", "/", 2), 1).alias("object_key"),
        F.substring_index("key", "/", 1).alias("bucket_name"),
        "size_bytes",
        "modified_at",
        content.alias("content"),
    )
    return objects_df.filter(~(is_catalog_file & (F.col("bucket_name") == keys.BRONZE)))


def lake_objects(
    spark: SparkSession, data_dir: str, within: Sequence[str] | None = None
) -> DataFrame:
    """Read the object store, optionally restricted to the given ``BUCKET/PATH`` files and folders.

    Oversized files are listed but never opened. Manifests and metadata have their own readers.
    """
    tree = FileTree(spark, f"{data_dir}/objects")
    key_to_read = F.when(F.col("size_bytes") <= keys.MAX_FILE_BYTES, F.col("key"))
    return _to_lake_objects(
        repartition_by_size(tree.files(within), "key"), tree.content(key_to_read)
    )


def exercise_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each exercise's metadata file as one string, using its folder name as the exercise ID."""
    tree = FileTree(spark, f"{data_dir}/objects/{keys.BRONZE}/{keys.EXERCISES}")
    files_df = tree.files(depth=2).filter(keys.segment("key", 1) == METADATA_FILE)
    return _read_text_files(tree, files_df).select(
        keys.segment("key", 0).alias("exercise_id"),
        F.col("text").alias("body"),
        "modified_at",
    )


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both manifests into one row per entry, numbered by position in the file.

    Missing or truncated files and missing lists produce no rows. Large files are read in parallel.
    """
    tree = FileTree(spark, f"{data_dir}/objects/{keys.BRONZE}")
    files_df = tree.files(
        [f"{directory}/{MANIFEST_FILE}" for directory in (keys.EXERCISES, keys.STAGING)]
    )
    is_staging = F.col("key").startswith(keys.STAGING)
    list_name = F.col("list_name")
    elements_df = json_lists.read_array_elements(
        tree, files_df, F.when(is_staging, 1).otherwise(2)
    )
    is_known_list = F.when(is_staging, list_name == "").otherwise(
        list_name.isin("created", "processed")
    )
    entries_df = with_pushdown_barrier(
        elements_df.filter(is_known_list), "entry", F.from_json("text", _ENTRY_SCHEMA)
    )
    return entries_df.filter(F.isnotnull("entry.id")).select(
        (F.col("start") * 2 + is_staging.cast("int")).alias("entry_no"),
        F.when(is_staging, keys.STAGING).otherwise(list_name).alias("list_name"),
        F.col("entry.id").alias("entry_id"),
        F.col("entry.data").cast(ENTRY_DATA_SCHEMA).alias("entry_data"),
    )


def _experiment_folder_glob(data_dir: str) -> str:
    """Return a glob for the experiment folders, so Spark reads them even if they look hidden."""
    return f"{escape_glob(data_dir)}/access_logs/*"


def _to_log_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        keys.file_name(keys.parent(_file_path())).alias("experiment_id"),
        F.col("_metadata.file_modification_time").alias("shipped_at"),
        F.col("value").alias("log_line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
    )


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read access log lines, numbered globally from the oldest file to the newest."""
    text_df = spark.read.text(
        _experiment_folder_glob(data_dir), recursiveFileLookup=True
    )
    lines_df = _to_log_lines(text_df).withColumn(
        "read_order", F.monotonically_increasing_id()
    )
    lines_df, _ = add_global_row_number(
        lines_df, ["shipped_at", "block", "read_order"], "line_id"
    )
    return lines_df.select("line_id", "experiment_id", "shipped_at", "log_line")


def stream_access_log(spark: SparkSession, data_dir: str, options: dict) -> DataFrame:
    """Stream access log lines as files arrive. Streams have no global order, so ``line_id`` is null."""
    reader = spark.readStream.options(**options)
    text_df = reader.text(_experiment_folder_glob(data_dir), recursiveFileLookup=True)
    return _to_log_lines(text_df).select(
        F.lit(None).cast("bigint").alias("line_id"),
        "experiment_id",
        "shipped_at",
        "log_line",
    )


def csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files in blocks of lines, using each file's top-level folder as the host."""
    tree = FileTree(spark, f"{data_dir}/csv_logs")
    return tree.line_blocks(tree.files()).select(
        F.col("key").alias("file_path"),
        keys.segment("key", 0).alias("host"),
        F.col("text").alias("content"),
        "lines_before",
    )


def service_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read monitoring endpoint responses, keyed by path hash and timestamped by file mtime."""
    tree = FileTree(spark, f"{data_dir}/service_polls")
    return _read_text_files(
        tree, tree.files().filter(keys.folder_segment("key", 1).isNotNull())
    ).select(
        F.xxhash64("key").alias("poll_id"),
        keys.segment("key", 0).alias("experiment_id"),
        keys.segment("key", 1).alias("endpoint"),
        F.col("modified_at").alias("polled_at"),
        F.col("text").alias("body"),
    )
