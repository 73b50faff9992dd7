"""Tests for the decoders exposed as SQL table functions."""

import re

import pytest

from sandtable.operators.limits import NO_LIMITS
from sandtable.plans import messages
from tests.brute_force import messages as slow_messages
from tests.brute_force.reading import valid_messages
from tests.support import messages as m
from tests.support.compare import assert_rows_equal, get_physical_plan, to_tuples
from tests.support.tables import lake_object, write_tables

FILES_QUERY_PREFIX = "SELECT object_key, content FROM lake_objects WHERE bucket_name = 'bronze' AND object_key"
DIS_TABLES = {
    "dis_states": slow_messages.dis_entity_states,
    "dis_entity_updates": slow_messages.dis_entity_updates,
    "dis_fires": slow_messages.dis_fires,
    "dis_detonations": slow_messages.dis_detonations,
    "dis_collisions": slow_messages.dis_collisions,
    "dis_transmitters": slow_messages.dis_transmitters,
}


def generate_query_variants(function, extension):
    files_query = f"{FILES_QUERY_PREFIX} ILIKE '%{extension}'"
    yield f"SELECT object_key, decoded.* FROM ({files_query}), LATERAL {function}(content) decoded"
    yield f"SELECT * FROM {function}_of(TABLE({files_query}))"


@pytest.mark.parametrize("function", DIS_TABLES)
def test_dis_functions_decode_in_arrow_batches_without_a_shuffle(
    spark, data_dir, tables, function
):
    for sql in generate_query_variants(function, ".bin"):
        decoded_df = messages.query_recordings(spark, sql, data_dir)
        assert_rows_equal(decoded_df, DIS_TABLES[function](tables))
        plan = get_physical_plan(decoded_df)
        assert "ArrowEvalPython" in plan and not re.search(
            "BatchEvalPython|Exchange|Join", plan
        )


def test_protobuf_function_returns_one_row_per_valid_message(spark, data_dir, tables):
    expected = [
        (frame.key, frame.offset, frame.context, frame.client)
        for frame in valid_messages(tables)
    ]
    for sql in generate_query_variants("protobuf_messages", ".pb"):
        decoded_df = messages.query_recordings(spark, sql, data_dir)
        assert_rows_equal(decoded_df.select(decoded_df.columns[:4]), expected)


def test_any_binary_value_can_be_decoded_and_limits_can_be_disabled(spark, tmp_path):
    oversized_frame = m.frame_message(m.update(7) + m.field(99, bytes(1_000_000)))
    input_dir = write_tables(
        tmp_path, lake_objects=[lake_object("a.pb", oversized_frame)]
    )
    sql = f"""
        SELECT name, entity
        FROM VALUES ('{{a}}', X'{m.entity_state_pdu(5).hex()}'), ('b', NULL) AS t(name, bytes)
        LATERAL VIEW OUTER inline(dis_states_array(bytes)) s -- keeps rows without states"""
    assert_rows_equal(
        messages.query_recordings(spark, sql, input_dir),
        [("{a}", "1:1:5"), ("b", None)],
    )
    sql = "SELECT knowledge_id FROM lake_objects, LATERAL protobuf_messages(content)"
    assert messages.query_recordings(spark, sql, input_dir).isEmpty()
    assert to_tuples(
        messages.query_recordings(spark, sql, input_dir, limits=NO_LIMITS)
    ) == [(7,)]
