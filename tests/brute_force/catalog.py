"""Reference implementation of the catalog that processes requests sequentially."""

import json
import re
from contextlib import suppress

from tests.brute_force.collectors import recorded_sessions

FORM_FIELDS = "name description simulation_type origin start_date end_date trained_force wiki_url".split()


def readable_metadata(tables):
    parsed = {}
    for row in tables["exercise_metadata"]:
        with suppress(ValueError):
            parsed[row["exercise_id"]] = json.loads(row["body"])
    return {
        exercise_id: metadata
        for exercise_id, metadata in parsed.items()
        if isinstance(metadata, dict)
    }


def _extract_form(request):
    return {
        re.sub("_(.)", lambda m: m[1].upper(), name): request[name]
        for name in FORM_FIELDS
    }


def _format_request_time(request):
    return (
        request["requested_at"]
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )


def _is_valid_request(request):
    origins = (None, "", "CA-SUL", "CA-LESTE")
    types = (None, "", "viva", "virtual", "construtiva")
    return request["origin"] in origins and request["simulation_type"] in types


class Catalog:
    """Catalog state after replaying requests of the given kinds; ``applied`` flags each success."""

    def __init__(self, tables, *kinds):
        self.exercises = readable_metadata(tables)
        self.files = {row["exercise_id"] for row in tables["exercise_metadata"]}
        entries = sorted(tables["manifest_entries"], key=lambda row: row["entry_no"])
        self.entries = [(row["list_name"], row["entry_id"]) for row in entries]
        bronze_keys = [
            row["object_key"]
            for row in tables["lake_objects"]
            if row["bucket_name"] == "bronze"
        ]
        self.sources = {key: key for key in bronze_keys}
        self.applied = {}
        self.last_request = {}
        self.uploads = {}
        self.paths = []
        requests = {
            (row["requested_at"], row["request_id"]): row
            for row in tables["catalog_requests"]
        }
        for _, request in sorted(requests.items()):
            if not kinds or request["request_kind"] in kinds:
                handler = getattr(self, f"_{request['request_kind']}")
                self.applied[request["request_id"]] = bool(
                    handler(request, request["target_id"])
                )

    def _take(self, folder, *list_names):
        entry_id = folder.split("/", 1)[1]
        self.entries = [
            entry
            for entry in self.entries
            if entry[1] != entry_id or entry[0] not in list_names
        ]
        folder_keys = [key for key in self.sources if key.startswith(f"{folder}/")]
        return {key.removeprefix(folder): self.sources.pop(key) for key in folder_keys}

    def _extend(self, request, field, element):
        exercise = self.exercises[request["target_id"]]
        exercise |= {
            field: [*(exercise.get(field) or []), element],
            "updatedAt": _format_request_time(request),
        }

    def _create(self, request, _):
        description_prefix = (request["description"] or "")[:6]
        if not _is_valid_request(request) or not re.fullmatch(
            "[A-Za-z0-9]*", description_prefix
        ):
            return False
        parts = [
            request["origin"],
            request["simulation_type"],
            description_prefix,
            _format_request_time(request)[:10],
        ]
        exercise_id = "-".join("undefined" if part is None else part for part in parts)
        self.exercises[exercise_id] = _extract_form(request) | {
            "createdAt": _format_request_time(request)
        }
        self.files.add(exercise_id)
        self.entries = [
            entry for entry in self.entries if entry != ("created", exercise_id)
        ]
        self.entries.append(("created", exercise_id))
        self.last_request[exercise_id] = request["request_id"]
        return True

    def _update(self, request, target_id):
        if not _is_valid_request(request) or target_id not in self.exercises:
            return False
        updates = {
            field: value for field, value in _extract_form(request).items() if value
        }
        self.exercises[target_id] |= updates | {
            "updatedAt": _format_request_time(request)
        }
        self.last_request[target_id] = request["request_id"]
        return True

    def _upload(self, request, target_id):
        file_name = (request["upload"] or {}).get("file_name")
        if not file_name or target_id not in self.exercises:
            return False
        path = f"exercises/{target_id}/documents/{file_name}"
        self._extend(request, "documents", {"name": file_name, "path": path})
        self.sources[path] = None
        size = request["upload"]["size_bytes"] or 0
        self.uploads[path] = {
            "bucket_name": "bronze",
            "size_bytes": size,
            "content": None,
        }
        return True

    def _link(self, request, target_id):
        outcomes = []
        for path_no, path in enumerate(request["input_paths"] or [], start=1):
            folder = (
                path
                if path is None or path.startswith("staging")
                else f"staging/{path}"
            )
            outcomes.append(self._move(request, target_id, folder))
            self.paths.append(
                (request["request_id"], path_no, target_id, folder, *outcomes[-1])
            )
        return any(moved_count for _, _, moved_count in outcomes)

    def _move(self, request, target_id, folder):
        if target_id not in self.exercises:
            return "Exercise not found", None, 0
        linked = filter(None, self.exercises[target_id].get("simulations") or [])
        if folder and folder in [
            simulation.get("originalPath") for simulation in linked
        ]:
            return "Folder already linked to exercise", None, 0
        is_staging_folder = re.fullmatch("staging/[^/]+", folder or "")
        if not is_staging_folder or not any(
            key.startswith(f"{folder}/") for key in self.sources
        ):
            return "Simulation data folder not found or empty", None, 0
        path = folder.replace("staging", f"exercises/{target_id}/simulations", 1)
        objects = self._take(folder, "staging")
        self.sources |= {path + suffix: source for suffix, source in objects.items()}
        self._extend(request, "simulations", {"path": path, "originalPath": folder})
        return "moved", path, len(objects)

    def _delete(self, _, target_id):
        if target_id is not None:
            self.exercises.pop(target_id, None)
            self.files.discard(target_id)
            self._take(f"exercises/{target_id}", "created", "processed")
        return target_id is not None

    def _delete_staging(self, _, target_id):
        if target_id is not None:
            self._take(f"staging/{target_id}", "staging")
        return target_id is not None


def link_simulations(tables):
    return Catalog(tables, "link").paths


def stream_catalog_state(tables):
    catalog = Catalog(tables, "create", "update", "delete")
    for exercise_id, exercise in catalog.exercises.items():
        values = [exercise.get(field) for field in ("name", "origin", "simulationType")]
        yield exercise_id, *values, catalog.last_request.get(exercise_id)


class LiveCatalog(Catalog):
    """Catalog state after replaying both request tables, interleaved with session publications."""

    def __init__(self, tables):
        super().__init__(tables | {"catalog_requests": []})
        self.sessions = list(recorded_sessions(tables))
        self.moves = {}
        link_requests = [
            row | {"request_kind": "link"} for row in tables["recording_links"]
        ]
        events = {(s.published, 0, n, 0): s for n, s in enumerate(self.sessions)}
        for table_index, rows in enumerate([tables["catalog_requests"], link_requests]):
            events |= {
                (row["requested_at"], 1, row["request_id"], table_index): row
                for row in rows
            }
        for (_, is_request, event_id, _), event in sorted(events.items()):
            if not is_request:
                self.sources[f"staging/{event.folder}/session {event_id}"] = event.key
                self.entries.append(("staging", event.folder))
            elif getattr(self, f"_{event['request_kind']}")(event, event["target_id"]):
                linked = [
                    self.sources[key]
                    for key in self.sources
                    if key.startswith("exercises/")
                ]
                self.moves = (
                    dict.fromkeys(linked, (event["target_id"], event_id)) | self.moves
                )


def stream_record_and_edit(tables):
    catalog = LiveCatalog(tables)
    prefix_by_source = {
        source: key.split("/")[0] for key, source in catalog.sources.items()
    }
    for session in catalog.sessions:
        state = {"staging": "staged", "exercises": "linked", None: "deleted"}[
            prefix_by_source.get(session.key)
        ]
        exercise_id, link_request_id = catalog.moves.get(session.key, (None, None))
        name = catalog.exercises[exercise_id].get("name") if state == "linked" else None
        yield *session.key, state, exercise_id, link_request_id, len(
            session.segments
        ), name
