"""MLlib models trained on recorded movement.

MLlib samples by partition, so training data is aggregated and deterministically ordered
first. The same recordings then produce the same model regardless of input partitioning.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, fill_null
from sandtable.functions.dis_text import id_text, type_domain
from sandtable.functions.vectors import Vector
from sandtable.operators import recordings
from sandtable.operators.analysis.positions import decode_located_states, with_geodetic
from sandtable.operators.analysis.tracks import TRACK_KEY
from sandtable.session import create_literal_df
from sandtable.sources.scratch import materialize

DEFAULT_NUM_AREAS = 8
AREA_SCHEMA = "area_no int, x double, y double, z double, states bigint, rms_m double"
LAND, AIR = 1, 2

_SEED = 7
_ROWS_PER_PARTITION = 500_000
_CELL_SIZES_M = (1000.0, 1.0, 0.001)
_CLUSTERS_PER_AREA = 4
_COARSE_PASSES = 3
_CONVERGENCE_TOLERANCE_M = 100.0
_MAX_SPEED = 10_000.0
_TEST_SPLIT_DIGITS = ("0", "1", "2", "3")


def _repartition_deterministically(
    df: DataFrame, row_count: int, key_cols: list[str]
) -> DataFrame:
    return df.repartition(
        row_count // _ROWS_PER_PARTITION + 1, *key_cols
    ).sortWithinPartitions(*key_cols)


def _stable_mean(value: ColumnOrName) -> Column:
    """Return the mean, rounded to hide floating-point noise caused by summation order."""
    return F.round(F.avg(value), 3)


def _aggregate_by_grid(locations: DataFrame, min_cells: int) -> tuple[DataFrame, int]:
    """Compute the mean and ``count`` per cell on the coarsest grid with at least ``min_cells`` cells."""
    for cell_size in _CELL_SIZES_M:
        cell = F.array(*[F.floor(F.col(axis) / cell_size) for axis in "xyz"]).alias(
            "cell"
        )
        mean = F.array(*[_stable_mean(axis) for axis in "xyz"]).alias("mean")
        cells = materialize(
            locations.groupBy(cell).agg(mean, F.count("*").alias("count"))
        )
        num_cells = cells.count()
        if num_cells == 0 or num_cells >= min_cells:
            break
    return cells, num_cells


def _initialize_centroids(
    locations: DataFrame, num_areas: int
) -> list[tuple[float, ...]]:
    """Choose initial centroids by over-clustering the grid aggregates and merging the clusters.

    Run directly with the final k, k-means can assign two centroids to one large area and
    none to a small, distant one.
    """
    initial_k = num_areas * _CLUSTERS_PER_AREA
    cells, num_cells = _aggregate_by_grid(locations, num_areas)
    if num_cells <= initial_k:
        return _merge_clusters(
            [(cell.mean, cell["count"]) for cell in sorted(cells.collect())], num_areas
        )
    points = _repartition_deterministically(cells, num_cells, ["cell"]).withColumn(
        "features", array_to_vector("mean")
    )
    model = KMeans(
        k=initial_k, seed=_SEED, weightCol="count", maxIter=_COARSE_PASSES
    ).fit(points)
    weights = model.transform(points).groupBy("prediction").sum("count").collect()
    centroids = model.clusterCenters()
    return _merge_clusters(
        [(centroids[index], weight) for index, weight in sorted(weights)], num_areas
    )


def _merge_clusters(
    clusters: list[tuple[Sequence[float], int]], num_areas: int
) -> list[tuple[float, ...]]:
    """Apply Ward's method: repeatedly merge the pair of clusters that adds the least squared error."""

    def merge_cost(pair: tuple[int, int]) -> float:
        (centroid_a, weight_a), (centroid_b, weight_b) = (
            clusters[index] for index in pair
        )
        return math.dist(centroid_a, centroid_b) ** 2 / (1 / weight_a + 1 / weight_b)

    while len(clusters) > num_areas:
        i, j = min(combinations(range(len(clusters)), 2), key=merge_cost)
        centroids, weights = zip(clusters[i], clusters.pop(j))
        clusters[i] = np.average(centroids, axis=0, weights=weights), sum(weights)
    return [tuple(np.round(centroid, 3).tolist()) for centroid, _ in clusters]


def _compute_cluster_stats(
    locations: DataFrame, centroids: list[tuple[float, ...]]
) -> list[Row]:
    """Return the state count, mean and RMS distance of each non-empty cluster, largest first."""
    location = Vector.named()
    distances = [
        F.struct(
            location.distance(Vector(*centroid)).alias("d"), F.lit(index).alias("i")
        )
        for index, centroid in enumerate(centroids)
    ]
    assigned = locations.withColumn(
        "nearest", F.least(*distances) if distances[1:] else distances[0]
    )
    cluster_stats = assigned.groupBy(F.col("nearest.i").alias("centre")).agg(
        F.count("*").alias("states"),
        F.array(*[_stable_mean(axis) for axis in "xyz"]).alias("mean"),
        F.round(F.sqrt(F.avg(F.col("nearest.d") ** 2)), 6).alias("rms_m"),
    )
    return sorted(
        cluster_stats.collect(), key=lambda cluster: (-cluster.states, cluster.centre)
    )


def find_activity_areas(
    objects: DataFrame, num_areas: int = DEFAULT_NUM_AREAS
) -> DataFrame:
    """Find centres of activity by running k-means on all states with a valid location.

    Centroids are initialized from grid aggregates, then refined on all states until convergence,
    which takes one scan if the areas are well separated. Only one row per centroid is collected.
    """
    locations = materialize(
        decode_located_states(recordings.files(objects, "DIS")).select(*"xyz")
    )
    centroids = _initialize_centroids(locations, num_areas)
    clusters = _compute_cluster_stats(locations, centroids) if centroids else []
    while any(
        math.dist(cluster.mean, centroids[cluster.centre]) > _CONVERGENCE_TOLERANCE_M
        for cluster in clusters
    ):
        centroids = [tuple(cluster.mean) for cluster in clusters]
        clusters = _compute_cluster_stats(locations, centroids)
    rows = [
        (area_no, *centroids[cluster.centre], cluster.states, cluster.rms_m)
        for area_no, cluster in enumerate(clusters, start=1)
    ]
    return create_literal_df(objects.sparkSession, rows, AREA_SCHEMA)


def _extract_track_features(objects: DataFrame) -> DataFrame:
    files = recordings.files(objects, "DIS", "session_folder", "file_order")
    states = with_geodetic(
        decode_located_states(files, ["entity", "entity_type", "vx", "vy", "vz"])
    )
    location = Vector.named()
    velocity = Vector.named("v")
    is_plausible = velocity.length() < _MAX_SPEED
    states = states.withColumns(
        {
            "speed": F.when(is_plausible, velocity.length()),
            "climb": F.when(
                is_plausible, F.abs(velocity.dot(location)) / location.length()
            ),
        }
    )
    features = [
        _stable_mean("speed"),
        F.max("speed"),
        F.max("climb"),
        _stable_mean("altitude"),
        F.max("altitude") - F.min("altitude"),
    ]
    is_test_split = F.substring(F.sha2("session_folder", 256), 1, 1).isin(
        *_TEST_SPLIT_DIGITS
    )
    tracks = states.groupBy(*TRACK_KEY).agg(
        F.when(is_test_split, "test").otherwise("train").alias("split"),
        type_domain(F.max_by("entity_type", recordings.recording_sort_key())).alias(
            "declared_domain"
        ),
        F.array(*[fill_null(feature, 0.0) for feature in features]).alias("movement"),
    )
    return tracks.filter(F.col("declared_domain").isin(LAND, AIR))


def predict_entity_domains(objects: DataFrame) -> DataFrame:
    """Return each land or air track's declared domain and the domain predicted from its movement.

    A quarter of the sessions are held out entirely, so the test tracks measure real accuracy.
    Class weights balance the two domains in training, however rare aircraft are.
    """
    tracks = materialize(_extract_track_features(objects)).withColumn(
        "features", array_to_vector("movement")
    )
    train_df = tracks.filter(F.col("split") == "train")
    class_counts = dict(train_df.groupBy("declared_domain").count().collect())
    if len(class_counts) < 2:
        predictions = tracks.withColumn("prediction", F.lit(0.0))
    else:
        is_air = F.col("declared_domain") == AIR
        class_weight = (
            F.when(is_air, class_counts[LAND])
            .otherwise(class_counts[AIR])
            .cast("double")
        )
        labeled_df = _repartition_deterministically(
            train_df, sum(class_counts.values()), TRACK_KEY
        ).withColumns({"label": is_air.cast("double"), "weight": class_weight})
        classifier = DecisionTreeClassifier(
            maxDepth=3,
            maxBins=128,
            minWeightFractionPerNode=0.02,
            weightCol="weight",
            seed=_SEED,
        )
        predictions = classifier.fit(labeled_df).transform(tracks)
    return predictions.select(
        "session_folder",
        id_text("entity").alias("entity"),
        "split",
        "declared_domain",
        F.when(F.col("prediction") == 1, AIR).otherwise(LAND).alias("predicted_domain"),
    )
