"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query to the buckets it probes. The two
sides are cogrouped in a shuffle, so neither is broadcast, and candidates are ranked by exact cosine
similarity. The number of probes is calibrated by measuring recall against brute force on a sample
of the queries.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.llm.arrays import concat_ranges, run_offsets, to_list_array
from sandtable.llm.corpus import settle
from sandtable.llm.cross_polytope import CrossPolytopeHash
from sandtable.operators.ordered import top_n_per_key
from sandtable.session import empty_table

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)
_ROUNDING_TOLERANCE = 1e-12
_PAIRS_PER_BATCH = 1 << 12


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    num_tables: int = 8,
    bucket_rows: int = 512,
    sample: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an ``embedding``; other columns are ignored. A query never
    matches its own id, and ties are broken by the smaller id. ``sample_recall`` is the recall
    measured on up to ``sample`` queries, and is at least ``recall``. A query with too few
    candidates is retried with more probes until it has ``k`` or has probed every bucket.

    Rows are dropped if their id or vector is null, or if the vector is zero or has a null or
    non-finite component. A query is only compared with vectors of the same dimension, and each
    dimension has its own index. Rows are deduplicated by id, and an empty input returns no rows.
    """
    vectors, queries = _select_valid_vectors(vectors), settle(
        _select_valid_vectors(queries)
    )
    dimension = F.size("vector").alias("length")
    counts = (
        vectors.groupBy(dimension)
        .count()
        .join(queries.select(dimension), "length", "left_semi")
    )
    settings = k, recall, num_tables, bucket_rows, sample, seed
    results = [
        _search_same_dimension(
            vectors.filter(dimension == n),
            queries.filter(dimension == n),
            num_vectors,
            *settings
        )
        for n, num_vectors in counts.collect()
    ]
    return reduce(
        DataFrame.union, results, empty_table(vectors.sparkSession, _RESULT_SCHEMA)
    )


def _search_same_dimension(
    vectors: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    k: int,
    recall: float,
    num_tables: int,
    bucket_rows: int,
    sample: int,
    seed: int,
) -> DataFrame:
    """Run ``search`` over ``num_vectors`` vectors of the same dimension."""
    sample_queries = (
        queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    )
    hasher = CrossPolytopeHash(
        num_tables, max(num_vectors // bucket_rows, 15).bit_length(), seed
    )
    # Among identical vectors, only those with the k + 1 smallest ids can be in any query's top k.
    candidates = top_n_per_key(vectors, ["vector"], ["vec_id"], k + 1, "copy")
    index = settle(candidates.select("vec_id", "vector", _buckets(hasher, 1)))
    num_probes, sample_recall = _calibrate_probes(
        index, sample_queries, hasher, k, recall
    )

    results = empty_table(vectors.sparkSession, _RESULT_SCHEMA).drop("sample_recall")
    while not queries.isEmpty():
        hashed_queries = settle(
            queries.select("vec_id", "vector", _buckets(hasher, num_probes))
        )
        matches = settle(
            _top_k_matches(
                _search_buckets(index, hashed_queries, k, 2 * bucket_rows).distinct(), k
            )
        )
        if num_probes >= 1 << hasher.bits:
            results = results.unionByName(matches)
            break
        completed_ids = matches.filter(F.col("rank") == k).select("query_id")
        results = results.unionByName(
            matches.join(completed_ids, "query_id", "left_semi")
        )
        queries = settle(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        num_probes *= 16
    return results.withColumn("sample_recall", F.lit(sample_recall))


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per id, preserving single precision if the input uses it."""
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    df = df.filter(is_finite & F.exists(vector, lambda value: value != 0))
    df = df.select(F.col("vec_id").cast("long"), vector.alias("vector")).dropna()
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two so that squaring cannot overflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _buckets(hasher: CrossPolytopeHash, num_probes: int) -> Column:
    @F.arrow_udf("array<long>")
    def buckets(vectors: pa.Array) -> pa.Array:
        matrix = _to_scaled_matrix(vectors)
        bucket_ids = hasher.buckets(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True), num_probes
        )
        return to_list_array(
            np.arange(len(bucket_ids) + 1) * bucket_ids[0].size, bucket_ids.ravel()
        )

    return buckets("vector").alias("buckets")


def _rank_candidates(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the ``k`` nearest candidates for each query.

    A matrix product prefilters the candidates. Scores are then recomputed pair by pair, because
    the product's rounding depends on its shape, and identical pairs must get the same score in
    every batch.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    if not (len(query_ids) and len(candidate_ids)):
        return pa.table(
            {
                "query_id": candidate_ids[:0],
                "vec_id": candidate_ids[:0],
                "score": np.zeros(0),
            }
        )
    a = _to_scaled_matrix(queries["vector"])
    b = _to_scaled_matrix(candidates["vector"])
    a_norms = np.linalg.norm(a, axis=1)
    b_norms = np.linalg.norm(b, axis=1)
    not_self = query_ids[:, None] != candidate_ids
    approx_scores = np.where(
        not_self, (a / a_norms[:, None]) @ (b / b_norms[:, None]).T, -np.inf
    )
    kth = max(len(candidate_ids) - k, 0)
    cutoff = (
        np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
    )
    rows, columns = np.nonzero((approx_scores >= cutoff) & not_self)
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = (a[rows[batch]] * b[columns[batch]]).sum(axis=1)
    scores /= a_norms[rows] * b_norms[columns]
    offsets = run_offsets(rows)
    order = np.lexsort([candidate_ids[columns], -scores, rows])
    top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": candidate_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _calibrate_probes(
    index: DataFrame,
    sample_queries: pa.Table,
    hasher: CrossPolytopeHash,
    k: int,
    recall: float,
) -> tuple[int, float]:
    """Return the fewest probes per table that reach ``recall`` on the sample, and the recall achieved."""

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rank_candidates(sample_queries, batch, k).to_batches()

    ground_truth = _top_k_matches(
        index.drop("buckets").mapInArrow(brute_force, _MATCH_SCHEMA), k
    )
    ground_truth = (
        index.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "buckets")
        .collect()
    )
    if not ground_truth:
        return 1, 1.0
    row_by_id = {
        vec_id: row for row, vec_id in enumerate(sample_queries["vec_id"].to_pylist())
    }
    max_probes = 16
    while True:
        probed = hasher.buckets(_to_scaled_matrix(sample_queries["vector"]), max_probes)
        hits = [
            (probed[row_by_id[query_id]].T == buckets).any(axis=1)
            for query_id, buckets in ground_truth
        ]
        recall_curve = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall_curve[-1] >= min(recall, 1):
            num_probes = int(np.argmax(recall_curve >= min(recall, 1))) + 1
            return num_probes, float(recall_curve[num_probes - 1])
        max_probes *= 4


def _search_buckets(
    index: DataFrame, queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the top matches within each bucket. Skewed buckets are split into tiles on both sides."""
    sides = {
        name: df.select("vec_id", "vector", F.explode("buckets").alias("bucket"))
        for name, df in (("queries", queries), ("index", index))
    }
    entries = [
        df.select("bucket", F.lit(name).alias("side")) for name, df in sides.items()
    ]
    tile_count_exprs = [
        F.ceil(F.count_if(F.col("side") == name) / tile_rows).alias(name)
        for name in sides
    ]
    tile_counts = entries[0].union(entries[1]).groupBy("bucket").agg(*tile_count_exprs)
    skewed_buckets = settle(tile_counts.filter(F.greatest(*sides) > 1))

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        df = sides[side].join(skewed_buckets, "bucket", "left").fillna(1, list(sides))
        df = df.filter(F.col(other_side) > 0).withColumn(
            side, F.pmod(F.xxhash64("vec_id"), side)
        )
        return df.withColumn(
            other_side,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_side) - 1)),
        )

    def rank_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _rank_candidates(tile_queries, candidates, k)

    query_tiles = assign_tiles("queries", "index").groupBy("bucket", *sides)
    index_tiles = assign_tiles("index", "queries").groupBy("bucket", *sides)
    return query_tiles.cogroup(index_tiles).applyInArrow(rank_tile, _MATCH_SCHEMA)
