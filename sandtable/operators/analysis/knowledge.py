"""Unit states as last reported by each knowledge group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.functions.columns import last_non_null, fill_null
from sandtable.operators import recordings
from sandtable.operators.wire import protobuf


def get_latest_unit_states(
    objects: DataFrame, max_body_bytes: int | None = None
) -> DataFrame:
    """Return the latest state per knowledge group and unit. Partial updates keep prior values."""
    update_keys = ["knowledge_id", "knowledge_group_id"]
    destruction_keys = ["destroyed_id", "destroyed_group_id"]
    position_columns = ["latitude", "longitude", "height"]
    frames = protobuf.decode(
        recordings.files(objects, "PROTO", "session_folder", "file_order"),
        [
            *update_keys,
            *destruction_keys,
            "pertinence",
            "has_position",
            *position_columns,
        ],
        longest=max_body_bytes,
    )
    # One message may contain both an update and a destruction, each with its own unit id.
    stacked_keys = F.stack(
        F.lit(2), F.lit(True), *update_keys, F.lit(False), *destruction_keys
    )
    events = frames.select(
        "*", stacked_keys.alias("is_update", "unit", "group")
    ).dropna(subset="unit")
    is_update = F.col("is_update")
    sort_key = recordings.recording_sort_key()
    is_position_update = is_update & F.col("has_position")
    unit_states = events.groupBy("unit", "group", "session_folder").agg(
        F.count_if(is_update).alias("updates"),
        F.max(F.when(is_update, F.struct(sort_key.alias("at"), "pertinence"))).alias(
            "latest"
        ),
        last_non_null(
            F.when(is_position_update, F.struct(*position_columns)), sort_key
        ).alias("place"),
        F.max(F.when(~is_update, sort_key)).alias("destroyed_at"),
    )
    return unit_states.filter("updates > 0").select(
        "session_folder",
        F.col("group").alias("knowledge_group_id"),
        F.col("unit").alias("knowledge_id"),
        "updates",
        F.col("latest.pertinence").alias("last_pertinence"),
        "place.latitude",
        "place.longitude",
        F.col("place.height").alias("altitude"),
        fill_null(F.col("destroyed_at") > F.col("latest.at"), False).alias(
            "is_destroyed"
        ),
    )
