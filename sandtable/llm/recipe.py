"""Inputs and configuration shared by the corpus jobs and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.llm import mixing
from sandtable.llm.bpe import Vocabulary
from sandtable.operators.ordered import add_global_row_number
from sandtable.sources.filesystem import escape_glob

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Weights at the start, middle and end of training, assigned round-robin to sources in name order.
# The schedules are decaying, constant and ramping up, with mean weights of 5, 2 and 1.
MIX_SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.25, 0.75, 2.25))

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    By default, Spark sends Arrow batches of up to 64 MB to Python. Unless the session already sets
    a batch size, this lowers it to keep each worker's memory within a few hundred megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from a local directory, defaulting to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder with {RANK_FILE}"
        )
    return Vocabulary.read(Path(folder, RANK_FILE))


def build_curriculum(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document sizes, per-source targets, and the document schedule in training order."""
    doc_sizes = mixing.compute_doc_sizes(docs)
    sources, _ = add_global_row_number(
        doc_sizes.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    schedule_options = F.array(*[F.lit(list(weights)) for weights in MIX_SCHEDULES])
    schedules = sources.withColumn(
        "weights", schedule_options[(F.col("place") - 1) % len(MIX_SCHEDULES)]
    )
    targets = mixing.compute_targets(doc_sizes, schedules, MIX_BUDGET, MAX_EPOCHS)
    return doc_sizes, targets, mixing.build_schedule(doc_sizes, targets)
