"""Tests for how recording and loading costs scale with the number of connections and files."""

import json
from unittest.mock import Mock, patch

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from sandtable.plans import loading
from sandtable.streaming import collector_state


def make_state_store_spy():
    """Return a fake state store handle for one key and a spy that records every state access."""
    spy = Mock()

    def get_value_state(name, *schemas):
        state, values = getattr(spy, name), [None]
        state.get.side_effect, state.update.side_effect = (
            lambda: values[-1],
            values.append,
        )
        return state

    def get_map_state(name, *schemas):
        state, values = getattr(spy, name), {}
        state.getValue.side_effect, state.updateValue.side_effect = (
            values.get,
            values.__setitem__,
        )
        return state

    return Mock(getValueState=get_value_state, getMapState=get_map_state), spy


def test_state_access_count_does_not_grow_with_active_connections():
    (handle, spy), sessionizer = (
        make_state_store_spy(),
        collector_state.CollectorSessionizer(),
    )
    sessionizer.init(handle)
    for batch in range(2):
        connections = [
            collector_state.ConnectionActivity(
                n, batch, n, f"10.0.0.{n % 9}", 3001, batch, 1, 5
            )._asdict()
            for n in range(1000)
        ]
        row = Row(
            connections=json.dumps(connections), slots="[]", clock_at=10**9, batch=batch
        )
        (change,) = sessionizer.handleInputRows((1,), iter([row]), None)

    assert (change.connections, change.messages, len(change.addresses)) == (
        1000,
        2000,
        9,
    )
    assert len(spy.mock_calls) <= 12


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(-5, 5), st.integers(-9, 9), min_size=1), max_size=9
    )
)
def test_last_seen_state_retains_idle_and_overflow_connections(batches):
    state, last_seen = collector_state.LastSeenState(make_state_store_spy()[0]), {}
    with patch.object(collector_state, "RECENT_CONNECTIONS", 3):
        for batch in batches:
            assert state.renew(batch) == {
                n: last_seen[n] for n in batch if n in last_seen
            }
            last_seen |= {
                n: max(timestamp, last_seen.get(n, timestamp))
                for n, timestamp in batch.items()
            }
