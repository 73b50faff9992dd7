"""Tests that each lookup type scans a small part of a large metric table, even after an upsert."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from sandtable.sources import metric_table
from sandtable.sources.metric_table import MetricTable
from sandtable.sources.workspace import Workspace
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.tables import at

SECONDS_PER_DAY = 86_400
LOOKUP_FILTERS = [
    {"experiment_id": "e17", "component": "c2"},
    {"since": at(SECONDS_PER_DAY), "until": at(SECONDS_PER_DAY + 7200)},
    {"component": "c1", "metric_name": "m3"},
    {"experiment_id": "e40", "since": at(3600), "until": at(3 * SECONDS_PER_DAY)},
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("metrics")
    metrics_df = spark.range(320_000).selectExpr(
        "id",
        "concat('e', id % 200) AS experiment_id",
        "concat('c', id div 200 % 5) AS component",
        f"timestamp_seconds({at(0).timestamp():.0f} + id div 10000 * 10800) collection_timestamp",
        "concat('m', id div 1000 % 10) AS metric_name",
        "CAST(id AS decimal(15, 6)) AS metric_value",
        "'s' AS unit",
        "timestamp(NULL) AS created_at",
    )
    metrics_df.write.parquet(f"{input_dir}/{metric_table.NAME}.parquet")
    table = MetricTable(Workspace(spark, str(input_dir), f"{input_dir}/out"))
    with patch.dict(
        metric_table.WRITE_OPTIONS, {"parquet.block.row.count.limit": "500"}
    ):
        table.create()
    table.upsert(metrics_df.where("id % 50001 = 0").drop("id"))
    return table


def count_scanned_rows(df):
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("values", LOOKUP_FILTERS, ids=lambda values: "-".join(values))
def test_lookup_skips_most_row_groups(table, values):
    result = table.look_up(**values)
    all_rows = table.read().toArrow()
    timestamps = all_rows["collection_timestamp"].to_pandas()
    mask = (timestamps >= values.get("since", timestamps.min())) & (
        timestamps < values.get("until", at(10**7))
    )
    for column in values.keys() & all_rows.column_names:
        mask &= all_rows[column].to_pandas() == values[column]
    assert_rows_equal(result, to_tuples(all_rows.filter(mask.to_numpy())))
    assert 0 < count_scanned_rows(result) < len(all_rows) / 3


def test_every_row_group_has_bloom_filter_on_experiment_id(spark, table):
    file_uri = table.read().inputFiles()[0]
    apache = spark._jvm.org.apache
    footer = apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), apache.hadoop.fs.Path(file_uri)
    )
    column_index = pq.read_schema(file_uri.removeprefix("file:")).names.index(
        "experiment_id"
    )
    offsets = [
        row_group.getColumns()[column_index].getBloomFilterOffset()
        for row_group in footer.getBlocks()
    ]
    assert len(offsets) > 1 and min(offsets) > 0
