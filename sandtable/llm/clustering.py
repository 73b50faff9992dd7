"""Exact k-means on quantised embeddings, rescanning only vectors that may have changed cluster.

Vectors stay in the blocks they were read into, together with their heaps (see ``gap_heaps``), and
are never shuffled. Each iteration checkpoints the blocks to shared storage and computes the next
centroids with a single aggregation of the per-block totals.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions.columns import is_finite
from sandtable.llm.corpus import settle, successive
from sandtable.llm.gap_heaps import BLOCK_SCHEMA, MAX_VECTOR_NORM, Block, Centroids
from sandtable.session import create_literal_df

BLOCK_VALUES = 1 << 19

_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class ClusteringResult:
    """The ``cluster`` and squared ``distance`` of each ``vec_id``, the final centroids, and the
    number of vectors compared against all centroids in each pass."""

    assigned: DataFrame
    centroids: np.ndarray
    rescanned: list[int]

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid``, ``size``, ``cluster_inertia`` and
        the total ``inertia``. Sums that overflow 64 bits are null."""
        inertia_sum = F.sum(F.col("distance").cast("decimal(28, 0)"))
        stats_df = (
            self.assigned.dropna(subset="cluster")
            .groupBy("cluster")
            .agg(F.count("*"), inertia_sum)
        )
        stats = dict.fromkeys(range(len(self.centroids)), (0, 0))
        stats |= {
            cluster: (size, int(inertia))
            for cluster, size, inertia in stats_df.collect()
        }
        total_inertia = sum(inertia for _, inertia in stats.values())
        rows = [
            (
                cluster,
                centroid,
                size,
                *(n if n < 2**63 else None for n in (inertia, total_inertia)),
            )
            for centroid, (cluster, (size, inertia)) in zip(
                self.centroids.tolist(), stats.items()
            )
        ]
        schema = "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
        return create_literal_df(self.assigned.sparkSession, rows, schema)


def cluster(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int,
    scale: int = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on ``embedding``, quantising each component x to ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, or all
    vectors if there are fewer. Each of up to ``rounds`` iterations moves a centroid to the floor of
    its cluster's mean; empty clusters keep their centroid. Ties go to the lowest cluster id.

    Embeddings that are null, do not match ``dimensions``, or contain a null or non-finite component
    are dropped. Those whose squared distances could overflow 64 bits get a null cluster and
    distance. Duplicate rows all count, rows with a null id are chosen last as initial centroids,
    other columns are ignored, and empty input returns no rows and no centroids.
    """
    is_valid = F.forall("embedding", is_finite) & (F.size("embedding") == dimensions)
    valid_df = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    in_range = _squared_norm(F.col("embedding")) <= (MAX_VECTOR_NORM / scale) ** 2
    unassigned_df = valid_df.filter(~in_range).selectExpr(
        "vec_id", "int(NULL) cluster", "bigint(NULL) distance"
    )
    valid_df = valid_df.filter(in_range)

    def quantise(embeddings: pa.Array) -> np.ndarray:
        values = np.floor(embeddings.flatten().to_numpy() * scale)
        return values.astype(np.int32).reshape(-1, dimensions)

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    seeds_df = (
        valid_df.withColumn("lot", sample_key)
        .orderBy(F.asc_nulls_last("lot"), "embedding")
        .limit(k)
    )
    points = quantise(seeds_df.toArrow()["embedding"].combine_chunks()).astype(np.int64)
    if not len(points):
        return ClusteringResult(unassigned_df, points, [])
    initial_centroids = Centroids(points, np.zeros(len(points)))
    block_rows = max(BLOCK_VALUES // dimensions, 1)

    def init_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(block_rows):
                yield Block.assigned(
                    chunk["vec_id"], quantise(chunk["embedding"]), initial_centroids
                ).to_row()

    with successive(valid_df.sparkSession) as checkpoint:
        blocks, centroids = (
            checkpoint(valid_df.mapInArrow(init_blocks, BLOCK_SCHEMA)),
            initial_centroids,
        )
        means, num_rescanned = _compute_centroids(blocks, centroids.points)
        rescan_counts = [num_rescanned]
        while len(rescan_counts) <= rounds and (means != centroids.points).any():
            centroids = centroids.moved_to(means)
            blocks = checkpoint(_reassign_blocks(blocks, centroids))
            means, num_rescanned = _compute_centroids(blocks, centroids.points)
            rescan_counts.append(num_rescanned)
        assignments_df = settle(
            _extract_assignments(blocks, centroids.points).union(unassigned_df)
        )
    return ClusteringResult(assignments_df, centroids.points, rescan_counts)


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (Block.from_row(row) for batch in batches for row in batch.to_struct_array())


def _reassign_blocks(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.follow(centroids).to_row() for block in _iter_blocks(batches))

    return blocks.mapInArrow(reassign, BLOCK_SCHEMA)


def _compute_centroids(blocks: DataFrame, points: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the updated centroids and the number of vectors rescanned in the last pass."""
    partial_sums_df = blocks.select(
        F.posexplode(F.array_append("totals", F.col("rescanned")))
    )
    sums = (
        partial_sums_df.groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28, 0)")))
        .collect()
    )
    *totals, num_rescanned = (int(total) for _, total in sorted(sums))
    totals = np.array(totals, object).reshape(len(points), -1)
    sizes = totals[:, -1:]
    means = (totals[:, :-1] // np.maximum(sizes, 1)).astype(np.int64)
    return np.where(sizes > 0, means, points), num_rescanned


def _extract_assignments(blocks: DataFrame, points: np.ndarray) -> DataFrame:
    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            clusters = block.clusters()
            distances = ((block.points - points[clusters]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {"vec_id": block.ids, "cluster": clusters, "distance": distances}
            )

    return blocks.mapInArrow(unpack_blocks, _ASSIGNMENT_SCHEMA)
