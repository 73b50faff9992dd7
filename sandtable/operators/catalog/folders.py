"""Measure, move and remove exercise and staging folders in the object listing.

Only the listing is modified. The underlying data is never moved and is located by ``source_key``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import fill_null
from sandtable.operators import recordings
from sandtable.operators.catalog import manifest
from sandtable.operators.hints import join_skewed


def _owner(area: str) -> Column:
    return F.when(
        F.col("bucket_name") == keys.BRONZE, keys.owner_folder("object_key", area)
    )


def _split_by_area(listing: DataFrame, area: str) -> tuple[DataFrame, DataFrame]:
    """Split the listing into objects in an area's folders, with their ``owner``, and all others.

    Joining only the first group avoids skew from null join keys.
    """
    area_objects = listing.withColumn("owner", _owner(area)).filter(
        F.isnotnull("owner")
    )
    return area_objects, listing.filter(_owner(area).isNull())


def sizes(listing: DataFrame, area: str) -> DataFrame:
    """Aggregate ``objects``, ``total_bytes`` and latest ``modified_at`` per ``owner`` in an area."""
    area_objects, _ = _split_by_area(recordings.filter_bronze(listing), area)
    return area_objects.groupBy("owner").agg(
        F.count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def remove(listing: DataFrame, area: str, owners: DataFrame) -> DataFrame:
    """Remove the area's folders named in ``owners``, a single-column DataFrame, from the listing."""
    area_objects, other_objects = _split_by_area(listing, area)
    remaining = join_skewed(
        area_objects, owners.toDF("owner").distinct(), "owner", "left_anti"
    )
    return other_objects.unionByName(remaining.drop("owner"))


def get_moved_objects(listing: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the objects in each move's staging ``folder``, re-keyed under its ``target_path``."""
    staging_objects, _ = _split_by_area(listing, keys.STAGING)
    targets = moves.select(
        keys.file_name("folder").alias("owner"), "folder", "target_path"
    )
    new_key = F.concat("target_path", F.substr("object_key", F.length("folder") + 1))
    return (
        staging_objects.join(targets, "owner")
        .withColumn("object_key", new_key)
        .select(listing.columns)
    )


def put(listing: DataFrame, objects: DataFrame) -> DataFrame:
    """Upsert objects into the listing by bucket and object key."""
    unchanged = listing.join(objects, ["bucket_name", "object_key"], "left_anti")
    return unchanged.unionByName(objects).select(listing.columns)


def compute_delete_impact(
    deletes: DataFrame, files: DataFrame, entries: DataFrame, listing: DataFrame
) -> DataFrame:
    """Report the objects, metadata and manifest entries removed by deleting each requested exercise."""
    folder_sizes = sizes(listing, keys.EXERCISES).withColumnRenamed(
        "owner", "exercise_id"
    )
    return (
        deletes.groupBy("exercise_id")
        .agg(F.count("*").alias("requests"))
        .join(folder_sizes, "exercise_id", "left")
        .join(
            files.selectExpr("exercise_id", "true AS has_metadata"),
            "exercise_id",
            "left",
        )
        .join(manifest.count_entries(entries), "exercise_id", "left")
        .select(
            "exercise_id",
            "requests",
            fill_null("objects", 0).alias("objects_removed"),
            fill_null("total_bytes", 0).alias("bytes_removed"),
            fill_null("has_metadata", False).alias("metadata_removed"),
            fill_null("created_entries", 0).alias("created_removed"),
            fill_null("processed_entries", 0).alias("processed_removed"),
        )
    )


def summarize_staging_folders(entries: DataFrame, listing: DataFrame) -> DataFrame:
    """Summarize the staging folders found in either the manifest or the object store."""
    staging_entries = manifest.get_last_entries(
        entries, manifest.STAGING
    ).withColumnRenamed("entry_id", "owner")
    return staging_entries.join(sizes(listing, keys.STAGING), "owner", "full").select(
        F.col("owner").alias("folder"),
        fill_null("entries", 0).alias("entries"),
        "entry_data.origin",
        "entry_data.created_at",
        fill_null("objects", 0).alias("objects"),
        fill_null("total_bytes", 0).alias("total_bytes"),
    )
