"""Tests for the physical plan properties that determine job cost on a large data lake."""

import re

import pytest

from sandtable.operators import session_files
from sandtable.plans import analysis, catalog, lake, messages, monitoring
from sandtable.sources.workspace import read_lake
from tests.support.compare import get_physical_plan


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(
    lake.file_inventory,
    catalog.simulation_dataset_kinds,
    catalog.list_staged_recordings,
    monitoring.storage_metrics,
    monitoring.storage_sample_estimate,
)
def test_listing_jobs_prune_content_column(spark, data_dir, job):
    schemas = re.findall("ReadSchema: (.*)", get_physical_plan(job(spark, data_dir)))
    assert schemas and not any("content" in schema for schema in schemas)


@parametrize_jobs(
    analysis.entity_track_summary,
    analysis.entity_final_states,
    analysis.match_shots,
    analysis.knowledge_picture,
)
def test_analysis_jobs_push_down_filters_and_decode_recordings_once(
    spark, data_dir, job
):
    plan = get_physical_plan(job(spark, data_dir))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert (
        "EqualTo(bucket_name,bronze)" in pushed_filters
        and "LessThanOrEqual(size_bytes" in pushed_filters
    )
    assert "Join" not in plan


@parametrize_jobs(monitoring.latest_runs, monitoring.recent_access_metrics)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, data_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, data_dir))
    )


def test_local_tracks_reuse_decoded_states(spark, data_dir):
    assert "Arrow" not in get_physical_plan(analysis.geo_local_tracks(spark, data_dir))


def test_compaction_shuffles_content_once(spark, data_dir):
    plan = get_physical_plan(session_files.compact(read_lake(spark, data_dir)))
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert sum("content" in columns for columns in exchange_inputs) == 1
