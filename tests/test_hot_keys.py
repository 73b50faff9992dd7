"""Tests that force the code paths for hot keys and large groups on small inputs."""

import random
from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import functions as F

from sandtable.operators import graph
from sandtable.operators.analysis import encounters
from sandtable.operators.hints import cluster_by_keys, join_skewed
from sandtable.operators.ordered import (
    RunningFirst,
    RunningLast,
    RunningSum,
    add_global_row_number,
    add_running_aggregates,
)
from sandtable.session import overriding, create_literal_df
from sandtable.sources.workspace import read_lake
from tests.brute_force import analysis as slow_analysis
from tests.support import messages as m
from tests.support.compare import assert_rows_equal, get_physical_plan, to_tuples
from tests.support.tables import lake_object, write_tables


def test_running_aggregates_carry_across_chunks(spark):
    rng = random.Random(2)
    values = [rng.choice([None, None, None, n]) for n in range(300)]
    df = create_literal_df(
        spark, [("hot", *row) for row in enumerate(values)], "key string, n int, v int"
    )

    result = add_running_aggregates(
        df.repartition(5),
        ["key"],
        F.floor(F.col("n") / 4),
        ["n"],
        total=RunningSum("v"),
        first=RunningFirst("v"),
        last=RunningLast("v"),
    )

    totals = accumulate(value or 0 for value in values)
    first_values = accumulate(values, lambda acc, x: x if acc is None else acc)
    last_values = accumulate(values, lambda acc, x: acc if x is None else x)
    assert_rows_equal(
        result.drop("key", "v"), zip(range(300), totals, first_values, last_values)
    )


def test_global_row_number_spans_range_partitions_with_skewed_values(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 100) AS value", "id")
    result, row_count = add_global_row_number(df, [F.desc("value"), "id"], "place")
    expected = sorted((-(n % 100 if n % 3 else 0), n) for n in range(3000))
    assert len(result.inputFiles()) > 1 and row_count == 3000
    assert_rows_equal(
        result,
        [
            (-value, n, row_number)
            for row_number, (value, n) in enumerate(expected, start=1)
        ],
    )


def test_large_graph_contraction_preserves_connected_components(spark):
    nodes = [str(number) for number in range(120)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:80]
    hub = nodes[80]
    spokes = nodes[81:]
    pairs = [*zip(chain, chain[1:]), *((hub, spoke) for spoke in spokes)]
    edges = [("large", max(pair), min(pair)) for pair in pairs * 2]
    edges += [("small", max(pair), min(pair)) for pair in pairs[:79]]
    edges = create_literal_df(spark, edges, "graph string, node string, lower string")

    result = graph.find_connected_components(edges, local_edges=100)

    chain_rows = [
        (node, min(chain), 80, 1 if node in (chain[0], chain[-1]) else 2)
        for node in chain
    ]
    star_rows = [
        (node, min(hub, *spokes), 40, 39 if node == hub else 1) for node in nodes[80:]
    ]
    expected = [("large", *row) for row in chain_rows + star_rows] + [
        ("small", *row) for row in chain_rows
    ]
    assert_rows_equal(result, expected)


def test_close_encounters_match_brute_force_on_dense_input(spark, tmp_path):
    rng = random.Random(6)
    recording = b"".join(
        m.entity_state_pdu(
            entity=rng.randint(1, 12),
            force=rng.randint(1, 3),
            location=[
                coordinate + rng.randrange(-150, 151, 25)
                for coordinate in m.LAND_LOCATION_ECEF
            ],
            clock=rng.randrange(-30_000, 30_001, 2_500) % 3_600_000,
        )
        for _ in range(900)
    )
    tables = {"lake_objects": [lake_object("staging/f/s/a_1.bin", recording)]}
    objects_df = read_lake(spark, write_tables(tmp_path, **tables))
    result = encounters.find_close_encounters(objects_df, states_per_share=7)
    assert_rows_equal(result, slow_analysis.close_encounters(tables))


def test_join_skewed_enables_aqe_skew_join(spark):
    df = spark.range(0, 90_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id % 50) key", "hash(id) v"
    )
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with ExitStack() as stack:
        for setting in settings.items():
            stack.enter_context(overriding(spark, *setting))
        counts_df = df.groupBy("key").count()
        plain_join_df = df.join(counts_df, "key")
        skew_join_df = join_skewed(df, counts_df, "key")
        assert_rows_equal(skew_join_df, to_tuples(plain_join_df))
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(plain_join_df)


def test_cluster_by_keys_colocates_rows_when_upstream_join_is_broadcast(spark):
    df = spark.range(0, 6000, 1, 3).selectExpr("id % 5 AS key", "id")
    joined_df = df.join(spark.range(5).toDF("key"), "key")
    with overriding(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "1k"):
        clustered_df = cluster_by_keys(joined_df, ["key"], ["id"]).mapInArrow(
            lambda batches: batches, joined_df.schema
        )
        key_partitions = set(
            to_tuples(clustered_df.select("key", F.spark_partition_id()))
        )
    assert len(key_partitions) == 5
