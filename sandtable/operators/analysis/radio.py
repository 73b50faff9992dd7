"""Radio traffic by frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.functions.columns import fill_null, safe_divide
from sandtable.functions.dis_layouts import SIGNAL, TRANSMITTER
from sandtable.operators import recordings
from sandtable.operators.ordered import RunningLast, add_running_aggregates
from sandtable.operators.wire import dis
from sandtable.sources.scratch import materialize

UNKNOWN_FREQUENCY = -1


def summarize_net_usage(objects: DataFrame) -> DataFrame:
    """Aggregate signals by session and frequency, forward-filling each radio's last frequency."""
    frames = dis.decode(
        recordings.files(objects, "DIS", "session_folder", "file_order"),
        [TRANSMITTER, SIGNAL],
        ["entity", "radio", "frequency", "bit_length", "samples", "sample_rate"],
    )
    radio_key = ["entity", "radio", "session_folder"]
    filled_frames = add_running_aggregates(
        materialize(frames),
        radio_key,
        "file_order",
        ["byte_offset"],
        tuned=RunningLast("frequency"),
    )
    return (
        filled_frames.filter(F.isnotnull("bit_length"))
        .groupBy(
            "session_folder", fill_null("tuned", UNKNOWN_FREQUENCY).alias("frequency")
        )
        .agg(
            F.count("*").alias("signals"),
            F.count_distinct("entity", "radio").alias("radios"),
            F.sum(F.floor(F.col("bit_length") / 8)).alias("data_bytes"),
            F.sum(safe_divide("samples", "sample_rate")).alias("audio_seconds"),
        )
    )
