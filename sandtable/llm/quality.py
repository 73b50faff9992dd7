"""Quality scores from a byte-level convolutional network.

Training uses local SGD (Stich, 2019): each task trains a model replica on its own shard of the
examples, and the replicas are averaged after each pass. Only weights leave the executors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandtable.llm.byte_network import Network
from sandtable.llm.corpus import (
    annotate,
    select_docs_with_id,
    settle,
    cleanup_intermediates,
)
from sandtable.llm.svm import sigmoid

_TEXTS_PER_CLASS_AND_STEP = 8
_MIN_PER_CLASS_AND_SHARD = 48


@cleanup_intermediates(keep_last=False)
def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    shards: int = 8,
    passes: int = 8,
    steps: int = 40,
    rate: float = 0.03,
    network: Network | None = None,
) -> Network:
    """Train a quality classifier on ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` untruncated texts per class are sampled by a hash of their ids. If
    ``network`` is given, training resumes from it.

    In each of the ``passes``, up to ``shards`` tasks run ``steps`` updates on class-balanced
    minibatches. The output bias is then corrected for the class prior, computed over all labels.
    The result does not depend on row order or partitioning.

    Null labels and ids are ignored, duplicate rows count once, and a document with any negative
    label is negative. Unless both classes are present, every text is scored with the smoothed
    fraction of positive labels.
    """
    docs = select_docs_with_id(docs)
    network = network or Network.untrained()
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("boolean")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("good"))
    labels = settle(labels.join(docs, "doc_id", "left_semi"))
    n_pos, n_neg = labels.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if n_pos and n_neg:
        shards = min(
            shards,
            math.ceil(min(n_pos, n_neg, max_examples) / _MIN_PER_CLASS_AND_SHARD),
        )
        sampled_labels = F.broadcast(_sample_and_shard(labels, max_examples, shards))
        examples = settle(
            docs.join(sampled_labels, "doc_id").repartition(shards, "shard").distinct()
        )
        for round_idx in range(passes):
            network = _train_round(
                examples,
                shards,
                network,
                round_idx,
                steps,
                rate * (1 - round_idx / passes),
            )
    return network._replace(
        output_bias=network.output_bias + math.log((n_pos + 0.5) / (n_neg + 0.5))
    )


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Add a ``score`` column with the probability that the text is high quality, without a shuffle.

    Only ``text`` is read. Very long texts are processed a few chunks at a time, not truncated.
    Null text is scored as an empty string, and duplicate rows get equal scores. An existing
    ``score`` column is overwritten, and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(sigmoid(network.log_odds(texts)))]

    return annotate(docs, score_batch, "score double")


def drop_low_quality(docs: DataFrame, network: Network, threshold: float) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score(docs.select("text", F.struct("*").alias("row")), network)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _sample_and_shard(labels: DataFrame, max_per_class: int, shards: int) -> DataFrame:
    """Sample up to ``max_per_class`` labels per class and assign them to shards round-robin."""
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    positives, negatives = (
        labels.filter(cond).orderBy(sort_keys).limit(max_per_class)
        for cond in ("good", "NOT good")
    )
    row_number = F.row_number().over(Window.partitionBy("good").orderBy(sort_keys))
    return positives.union(negatives).withColumn("shard", row_number % shards)


def _train_round(
    examples: DataFrame,
    shards: int,
    network: Network,
    round_idx: int,
    steps: int,
    rate: float,
) -> Network:
    def train_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        batches = _iter_minibatches(
            rows, steps, np.random.default_rng([round_idx, shard])
        )
        return pa.table(
            {"shard": [shard], "weights": [network.after(batches, rate).flat()]}
        )

    # Partition explicitly: AQE would coalesce these small but compute-heavy groups into one task.
    by_shard = examples.repartitionById(shards, "shard").groupBy("shard")
    replicas = sorted(
        by_shard.applyInArrow(train_shard, "shard long, weights array<float>").collect()
    )
    return network.shaped(np.mean([weights for _, weights in replicas], axis=0))


def _iter_minibatches(
    rows: pa.Table, steps: int, rng: np.random.Generator
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = rows["text"].cast(pa.large_string()).combine_chunks()
    labels = rows["good"].to_numpy()
    shape = steps, _TEXTS_PER_CLASS_AND_STEP
    class_indices = [
        np.resize(rng.permutation(np.flatnonzero(mask)), shape)
        for mask in (labels, ~labels)
    ]
    return ((texts.take(batch), labels[batch]) for batch in np.hstack(class_indices))
