"""Reference implementations of the exercise table ingestion and its downstream jobs."""

import json
import re
from collections import Counter, defaultdict

from tests.brute_force import analysis, messages
from tests.brute_force.catalog import Catalog, readable_metadata
from tests.brute_force.reading import (
    bronze_objects,
    group_by,
    extract_pdf_text,
    read_recordings,
    valid_messages,
    whole,
)


def _exercise_path_prefixes(exercise):
    paths = [
        (item or {}).get("path") or "" for item in exercise.get("simulations") or []
    ]
    return {f"{path.rstrip('/')}/" for path in paths} - {"/"}


def ingest_dis_messages(tables):
    frames_by_key = group_by(whole(tables, 1), lambda f: f.key)
    for exercise_id, exercise in readable_metadata(tables).items():
        prefixes = tuple(_exercise_path_prefixes(exercise))
        for f in (
            f
            for key in frames_by_key
            if key.startswith(prefixes)
            for f in frames_by_key[key]
        ):
            yield exercise_id, f.key, f.offset, *f.get(
                16, "HBxB"
            ), *f.location, f.timestamp


def ingest_protobuf_messages(tables):
    frames_by_key = group_by(valid_messages(tables), lambda f: f.key)
    dis_files = dict(read_recordings(tables, ".bin"))
    for exercise_id, exercise in readable_metadata(tables).items():
        prefixes = tuple(
            p
            for p in _exercise_path_prefixes(exercise)
            if not any(key.startswith(p) for key in dis_files)
        )
        for f in (
            f
            for key in frames_by_key
            if key.startswith(prefixes)
            for f in frames_by_key[key]
        ):
            update = f.update
            update_fields = (
                (update.unit, update.group, *update.place, update.pertinence)
                if update
                else [None] * 6
            )
            yield exercise_id, f.key, f.offset, f.context, f.client, *update_fields, "SUCCESS"


def documents(tables):
    objects = bronze_objects(tables)
    for exercise_id, exercise in readable_metadata(tables).items():
        listed_docs = filter(None, exercise.get("documents") or [])
        titles = {
            d.get("path"): d["name"]
            for d in listed_docs
            if d["name"].lower().endswith(".pdf")
        }
        for key in titles.keys() & objects.keys():
            if objects[key]["size_bytes"] > 104_857_600:
                yield exercise_id, key, titles[
                    key
                ], "[AVISO: Arquivo muito grande]", "SUCCESS"
            elif objects[key]["content"]:
                text = extract_pdf_text(objects[key]["content"])
                yield exercise_id, key, titles[key], text, (
                    "ERROR" if text[:5] == "[ERRO" else "SUCCESS"
                )


def search_documents(tables):
    tokenized_docs = [
        (d[:3], re.findall(r"[^\W_]+", d[3].lower()))
        for d in documents(tables)
        if d[4] != "ERROR"
    ]
    for term in ("munição", "ponte", "comboio"):
        hits = {
            document: words.count(term)
            for document, words in tokenized_docs
            if term in words
        }
        for document, count in hits.items():
            yield term, *document, count, 1 + sum(
                other > count for other in hits.values()
            )


def _group_by_exercise(tables):
    sources = documents, ingest_dis_messages, ingest_protobuf_messages
    return [group_by(source(tables), lambda row: row[0]) for source in sources]


def sql_exercise_overview(tables):
    docs, dis, protobuf = _group_by_exercise(tables)
    for exercise_id in {*docs, *dis, *protobuf}:
        failed_count = sum(row[4] == "ERROR" for row in docs[exercise_id])
        entities, forces = (
            {row[column] for row in dis[exercise_id]} for column in (3, 4)
        )
        units = {row[5] for row in protobuf[exercise_id]} - {None}
        to_count = dis[exercise_id], entities, forces, protobuf[exercise_id], units
        yield exercise_id, len(docs[exercise_id]), failed_count, *map(len, to_count)


def process_ready_exercises(tables):
    ingested = _group_by_exercise(tables)
    entry_counts = Counter(
        (row["list_name"], row["entry_id"]) for row in tables["manifest_entries"]
    )
    for exercise_id, exercise in readable_metadata(tables).items():
        created = entry_counts["created", exercise_id]
        processed = entry_counts["processed", exercise_id]
        if created and exercise.get("documents") and exercise.get("simulations"):
            row_counts = [len(rows[exercise_id]) for rows in ingested]
            if any(row_counts[1:]):
                yield exercise_id, "processed", *row_counts, 0, processed + 1
            else:
                yield exercise_id, "failed", *row_counts, created, processed


def process_scheduled_arrivals(tables):
    def is_before_cutoff(row):
        if "modified_at" in row:
            return row["modified_at"].isoformat() < "2026-03-09"
        times = [
            (row["entry_data"] or {}).get(field)
            for field in ("created_at", "processed_at")
        ]
        return all(time is None or time < "2026-03-09" for time in times)

    arrived_tables = {
        "manifest_entries": [],
        "exercise_metadata": [],
        "lake_objects": [],
    }
    for run_no in (1, 2):
        for table_name, rows in arrived_tables.items():
            rows += [
                row
                for row in tables[table_name]
                if is_before_cutoff(row) == (run_no == 1)
            ]
        report = list(process_ready_exercises(arrived_tables))
        yield from ((run_no, *row) for row in report)
        processed_ids = {row[0] for row in report if row[1] == "processed"}
        entries = arrived_tables["manifest_entries"]
        keys_to_remove = {("created", exercise_id) for exercise_id in processed_ids}
        entries[:] = [
            e for e in entries if (e["list_name"], e["entry_id"]) not in keys_to_remove
        ]
        entries += [
            {"list_name": "processed", "entry_id": exercise_id}
            for exercise_id in processed_ids
        ]


def _apply_requests(tables):
    catalog = Catalog(tables)
    stored_objects = bronze_objects(tables)
    metadata = [
        {"exercise_id": exercise_id, "body": json.dumps(e)}
        for exercise_id, e in catalog.exercises.items()
    ]
    objects = [
        (stored_objects[source] if source else catalog.uploads[key])
        | {"object_key": key}
        for key, source in catalog.sources.items()
    ]
    return tables | {"exercise_metadata": metadata, "lake_objects": objects}


def refresh_exercise_tables(tables):
    table_names = "pdf_documents", "dis_messages", "protobuf_messages"
    for table, before, after in zip(
        table_names, *map(_group_by_exercise, (tables, _apply_requests(tables)))
    ):
        for exercise_id in {*before, *after}:
            old, new = (
                Counter(map(repr, rows[exercise_id])) for rows in (before, after)
            )
            yield table, exercise_id, *(
                rows.total() for rows in (old, new - old, old - new, new)
            )


def analyse_current_lake(tables):
    tables = _apply_requests(tables)
    totals = defaultdict(Counter)
    for key, row in bronze_objects(tables).items():
        if exercise_match := re.match("exercises/([^/]*)/", key):
            totals[exercise_match[1]].update(files=1, total_bytes=row["size_bytes"])
    for exercise_id, _, _, frames, *_ in messages.dis_type_histogram(tables):
        totals[exercise_id].update(frames=frames)
    for exercise_id, _, _, shots, _, hits, _ in analysis.force_scoreboard(tables):
        totals[exercise_id].update(shots=shots, hits=hits)
    for exercise_id, _, _, dis, protobuf, _ in analysis.position_density(tables):
        totals[exercise_id].update(cells=1, dis=dis, protobuf=protobuf)
    for _, exercise_id, _, _, occurrences, _ in search_documents(tables):
        totals[exercise_id].update(matches=occurrences)
    metrics = "files total_bytes frames shots hits cells dis protobuf matches".split()
    return [
        (exercise_id, *(counts[metric] for metric in metrics))
        for exercise_id, counts in totals.items()
    ]
