"""Seeded random test data with low-cardinality keys and timestamps, to force conflicts."""

import random
from collections import defaultdict
from itertools import count

from tests.support import messages as m
from tests.support.tables import (
    manifest_entry,
    feed_event,
    lake_object,
    metadata_file,
    catalog_request,
)

_NUM_SCENARIOS = 25
_REQUEST_KINDS = [
    "create",
    "update",
    "update",
    "upload",
    "link",
    "link",
    "delete",
    "delete_staging",
]


def _add_catalog_history(
    rng: random.Random, scenario: int, id_counter: count, tables: dict
) -> None:
    descriptions = [f"W{scenario}{letter}" for letter in "ab"]
    exercise_ids = [
        f"CA-SUL-viva-{description}-2026-03-08" for description in descriptions
    ]
    folders = [f"w{scenario}f{index}" for index in range(4)]
    for exercise_id in rng.sample(exercise_ids, rng.randint(1, 2)):
        linked_simulation = {
            "path": "elsewhere",
            "originalPath": f"staging/{rng.choice(folders)}",
        }
        tables["exercise_metadata"].append(
            metadata_file(exercise_id, [], [linked_simulation], name="stored")
        )
        tables["manifest_entries"].append(
            manifest_entry(
                next(id_counter), rng.choice(["created", "processed"]), exercise_id
            )
        )
        conflicting_key = f"exercises/{exercise_id}/simulations/{folders[0]}/s/a.txt"
        tables["lake_objects"].append(lake_object(conflicting_key, b"old"))
    for folder in folders[:3]:
        tables["lake_objects"].append(
            lake_object(f"staging/{folder}/s/a.txt", b"staged")
        )
        tables["manifest_entries"].append(
            manifest_entry(next(id_counter), "staging", folder)
        )
    for kind in rng.choices(_REQUEST_KINDS, k=16):
        row = catalog_request(
            next(id_counter),
            rng.randrange(0, 200, 20),
            kind,
            rng.choice(folders if kind == "delete_staging" else exercise_ids),
            file=rng.choice("xy"),
            paths=rng.choices(folders, k=2),
            name=rng.choice([None, "", "one", "two"]),
            description=rng.choice(descriptions),
            origin=rng.choice(["CA-SUL"] * 5 + ["nowhere"]),
            simulation_type="viva",
        )
        tables["catalog_requests"] += [row] * rng.choice([1, 1, 2])


def _add_feed_events(
    rng: random.Random, scenario: int, id_counter: count, tables: dict
) -> None:
    for _ in range(24):
        seconds = rng.randrange(0, 300, 5)
        row = feed_event(
            next(id_counter),
            seconds,
            rng.choice(["open", "close", "message", "message"]),
            rng.choice(
                [None, m.entity_state_pdu(rng.randint(1, 2), clock=rng.randrange(9000))]
            ),
            connection=seconds // rng.choice([20, 20, 25]),
            delay=rng.choice([0, 60, 61]),
            collector_id=-100 - scenario,
            client_ip=rng.choice(["198.51.100.1", "2001:db8::2"]),
            port=rng.choice([3001, 3001, 3002]),
        )
        tables["collector_events"] += [row] * rng.choice([1, 1, 2])


def _add_feed_requests(rng: random.Random, id_counter: count, tables: dict) -> None:
    """Add link and delete requests for the staging folders that the feeds are still writing to.
    Some links share their timestamp and ID with a catalog request."""
    folders = ["198.51.100.1_2026-03-08", "2001_db8__2_2026-03-08"]
    requests_by_id = {row["request_id"]: row for row in tables["catalog_requests"]}
    for base_request in rng.sample([*requests_by_id.values()], 30):
        request_id = base_request["request_id"]
        target_id = base_request["target_id"]
        paths = [rng.choice(folders)]
        link_request = catalog_request(
            -request_id, rng.randrange(0, 290, 5), "link", target_id, paths=paths
        )
        tables["recording_links"] += [
            base_request | {"input_paths": paths},
            link_request,
            link_request,
        ]
    for seconds in (35, 120, 225):
        delete_request = catalog_request(
            next(id_counter), seconds, "delete_staging", rng.choice(folders)
        )
        tables["catalog_requests"].append(delete_request)


def build_random_tables() -> dict[str, list[dict]]:
    """Generate catalog histories and feed events, keyed by table name."""
    rng = random.Random(8)
    id_counter = count(8_000_000_000)
    tables = defaultdict(list)
    for scenario in range(_NUM_SCENARIOS):
        _add_catalog_history(rng, scenario, id_counter, tables)
        _add_feed_events(rng, scenario, id_counter, tables)
    _add_feed_requests(rng, id_counter, tables)
    return tables
