"""Reference after-action analyses using iteration, rotation matrices and all-pairs comparison."""

import math
from itertools import combinations, pairwise

import numpy as np

from tests.brute_force.reading import group_by, valid_messages, whole

A, B = 6378137.0, 6356752.3142
E2 = 1 - B**2 / A**2
HOUR_MS = 3_600_000


def ecef_to_geodetic(x, y, z):
    latitude, xy_distance = 0.0, math.hypot(x, y)
    for _ in range(12):
        normal_radius = A / math.sqrt(1 - E2 * math.sin(latitude) ** 2)
        adjusted_z = z + E2 * normal_radius * math.sin(latitude)
        latitude = math.atan2(adjusted_z, xy_distance)
    return (
        math.degrees(latitude),
        math.degrees(math.atan2(y, x)),
        math.hypot(xy_distance, adjusted_z) - normal_radius,
    )


def rotation_matrix(z_angle, y_angle, x_angle):
    def plane_rotation(angle, i, j):
        matrix = np.eye(3)
        matrix[i, i] = matrix[j, j] = math.cos(angle)
        matrix[j, i], matrix[i, j] = math.sin(angle), -math.sin(angle)
        return matrix

    return (
        plane_rotation(z_angle, 0, 1)
        @ plane_rotation(y_angle, 2, 0)
        @ plane_rotation(x_angle, 1, 2)
    )


def ned_axes(latitude, longitude, _altitude=0):
    return rotation_matrix(math.radians(longitude), math.radians(-90 - latitude), 0)


def geodetic_to_ecef(latitude, longitude, altitude):
    up = -ned_axes(latitude, longitude)[:, 2]
    scaled_up = up * [A**2, A**2, B**2]
    return scaled_up / math.sqrt(scaled_up @ up) + altitude * up


def placed_states(tables):
    return [f for f in whole(tables, 1) if f.is_placed]


def group_tracks(tables):
    return group_by(placed_states(tables), lambda f: (f.folder, f.id(12)))


def geo_entity_positions(tables):
    for f in whole(tables, 1):
        x, y, z = f.location
        position = "invalid", None, None, None
        if f.is_placed:
            position = "placed", *ecef_to_geodetic(x, y, z)
        elif x == y == 0 and z and math.isfinite(z):
            position = "pole", math.copysign(90, z), 69.0, round(abs(z) - B, 2)
        yield f.key, f.offset, f.id(12), *position


def geo_entity_attitudes(tables):
    for f in placed_states(tables):
        if np.isfinite(f.get(72, "3f")).all():
            m = ned_axes(*ecef_to_geodetic(*f.location)).T @ rotation_matrix(
                *f.get(72, "3f")
            )
            angles = (
                math.atan2(m[1, 0], m[0, 0]),
                -math.asin(m[2, 0]),
                math.atan2(m[2, 1], m[2, 2]),
            )
            yield f.key, f.offset, f.id(12), *map(math.degrees, angles)


def geo_local_tracks(tables):
    for (_, entity), states in group_tracks(tables).items():
        origin = states[0].location
        axes = ned_axes(*ecef_to_geodetic(*origin))
        for point_no, f in enumerate(states, start=1):
            north, east, down = np.subtract(f.location, origin) @ axes
            slant_range = math.dist(f.location, origin)
            angles = (0, 0)
            if slant_range:
                angles = math.atan2(east, north), math.atan2(
                    -down, math.hypot(north, east)
                )
            polar = slant_range, *map(math.degrees, angles)
            yield f.key, f.offset, entity, point_no, north, east, down, *polar


def _transverse_mercator(latitude, longitude_offset):
    """Compute the exact projection by extending the meridian arc to complex isometric latitude."""
    e = math.sqrt(E2)

    def isometric_latitude(angle):
        return np.arctanh(np.sin(angle)) - e * np.arctanh(e * np.sin(angle))

    def parallel_radius(angle):
        return A * np.cos(angle) / np.sqrt(1 - E2 * np.sin(angle) ** 2)

    def meridian_radius(angle):
        return A * (1 - E2) / (1 - E2 * np.sin(angle) ** 2) ** 1.5

    target, angle = isometric_latitude(latitude) + 1j * longitude_offset, complex(
        latitude
    )
    for _ in range(5):
        angle -= (
            (isometric_latitude(angle) - target)
            * parallel_radius(angle)
            / meridian_radius(angle)
        )
    nodes, weights = np.polynomial.legendre.leggauss(12)
    arc = 0.9996 * angle / 2 * (weights @ meridian_radius(angle * (nodes + 1) / 2))
    return (
        500_000 + arc.imag,
        arc.real,
        0.9996 * abs(parallel_radius(angle) / parallel_radius(latitude)),
    )


def geo_utm_positions(tables):
    for f in placed_states(tables):
        latitude, longitude, _ = ecef_to_geodetic(*f.location)
        zone = math.floor((longitude + 180) / 6) + 1
        if 56 <= latitude < 64 and 3 <= longitude < 12:
            zone = 32
        if 72 <= latitude < 84 and 0 <= longitude < 42:
            zone = 31 + 2 * int((longitude + 3) // 12)
        band = (
            "CDEFGHJKLMNPQRSTUVWX"[int(latitude + 80) // 8]
            if -80 <= latitude < 80
            else "Z"
        )
        longitude_offset = math.radians(longitude - 6 * zone + 183)
        yield f.key, f.offset, f"{zone}{band}", *_transverse_mercator(
            math.radians(latitude), longitude_offset
        )


def _located_messages(tables):
    for f in valid_messages(tables):
        if f.update and f.update.located:
            latitude, longitude, _ = f.update.place
            if abs(latitude) <= 90 and abs(longitude) <= 180:
                yield f


def unit_updates(tables):
    return [f for f in _located_messages(tables) if math.isfinite(f.update.place[2])]


def geo_knowledge_ecef(tables):
    for f in unit_updates(tables):
        point = geodetic_to_ecef(*f.update.place)
        sin2_lat = math.sin(math.radians(f.update.place[0])) ** 2
        gravity = (
            9.7803267715
            * (1 + 0.001931851353 * sin2_lat)
            / math.sqrt(1 - 0.0066943800229 * sin2_lat)
        )
        scene_position = point - geodetic_to_ecef(-25, -50, 100)
        yield f.key, f.offset, f.update.unit, *point, *scene_position, gravity


def position_density(tables):
    points = [
        (f.exercise, ecef_to_geodetic(*f.location), f.id(12))
        for f in placed_states(tables)
    ]
    points += [(f.exercise, f.update.place, None) for f in _located_messages(tables)]
    cells = group_by(
        points, lambda p: (p[0], math.floor(p[1][0] * 100), math.floor(p[1][1] * 100))
    )
    for cell, cell_points in cells.items():
        entities = [entity for _, _, entity in cell_points if entity]
        if cell[0] is not None:
            yield *cell, len(entities), len(cell_points) - len(entities), len(
                set(entities)
            )


def entity_track_summary(tables):
    for track_key, states in group_tracks(tables).items():
        first, last = states[0], states[-1]
        path_length = math.fsum(
            math.dist(a.location, b.location) for a, b in pairwise(states)
        )
        speeds = filter(math.isfinite, (math.hypot(*f.get(36, "3f")) for f in states))
        metrics = (
            path_length,
            math.dist(first.location, last.location),
            max(speeds, default=None),
        )
        yield *track_key, len(states), last.raw[18], last.type_at(20), *metrics


def dead_reckoning_error(tables):
    for track_key, states in group_tracks(tables).items():
        errors = []
        for a, b in pairwise(states):
            gap_ms = 0 if None in (a.clock, b.clock) else (b.clock - a.clock) % HOUR_MS
            velocity = np.array(a.get(36, "3f"))
            if 1 <= gap_ms <= 60_000 and np.isfinite(velocity).all():
                errors.append(
                    math.dist(a.location + velocity * gap_ms / 1000, b.location)
                )
        if errors:
            yield *track_key, len(errors), sum(errors) / len(errors), max(errors)


def entity_final_states(tables):
    for track_key, frames in group_by(
        whole(tables, 1, 67), lambda f: (f.folder, f.id(12))
    ).items():
        full_states = [f for f in frames if f.pdu_type == 1]
        last = frames[-1]
        identity = [None] * 3
        if full_states:
            identity = (
                full_states[-1].raw[18],
                full_states[-1].type_at(20),
                full_states[-1].marking,
            )
        appearance = last.get(84 if last.pdu_type == 1 else 68, "I")
        yield *track_key, len(full_states), len(frames) - len(
            full_states
        ), *identity, *last.location, *appearance


def close_encounters(tables):
    timestamped_states = [f for f in placed_states(tables) if f.clock is not None]
    for folder, states in group_by(timestamped_states, lambda f: f.folder).items():
        points = sorted((f.id(12), f.raw[18], f.clock, f.location) for f in states)
        candidates = [
            (a[0], b[0], math.dist(a[3], b[3]))
            for a, b in combinations(points, 2)
            if a[0] != b[0]
            and a[1] != b[1]
            and not 5000 < abs(a[2] - b[2]) < HOUR_MS - 5000
        ]
        encounters = [candidate for candidate in candidates if candidate[2] <= 100]
        for pair, pair_encounters in group_by(
            encounters, lambda encounter: encounter[:2]
        ).items():
            yield folder, *pair, len(pair_encounters), min(
                encounter[2] for encounter in pair_encounters
            )


def _group_shot_events(tables):
    for event_key, frames in group_by(
        whole(tables, 2, 3), lambda f: (f.folder, f.id(30))
    ).items():
        by_type = group_by(frames, lambda f: f.pdu_type)
        yield event_key, by_type[2], by_type[3]


def match_shots(tables):
    for event_key, fires, detonations in _group_shot_events(tables):
        outcome = "no_detonation" if fires else "no_fire"
        flight_ms = None
        distance = None
        if fires and detonations:
            outcome = "matched"
            shot = fires[0]
            impact = detonations[0]
            if None not in (shot.clock, impact.clock):
                flight_ms = (
                    impact.clock - shot.clock + HOUR_MS // 2
                ) % HOUR_MS - HOUR_MS // 2
            if shot.is_placed and impact.is_placed:
                distance = math.dist(shot.location, impact.location)
        first = (fires or detonations)[0]
        result = detonations[0].raw[100] if detonations else None
        entity_ids = first.id(12), first.id(18)
        yield *event_key, len(fires), len(
            detonations
        ), outcome, *entity_ids, result, flight_ms, distance


def force_scoreboard(tables):
    forces = {(f.folder, f.id(12)): f.raw[18] for f in whole(tables, 1)}
    shots = []
    for (folder, _), fires, detonations in _group_shot_events(tables):
        if fires and fires[0].exercise is not None:
            force_ids = [
                forces.get((folder, fires[0].id(offset)), -1) for offset in (12, 18)
            ]
            is_hit = any(detonation.raw[100] == 1 for detonation in detonations)
            shots.append(
                ((fires[0].exercise, *force_ids), fires[0].get(76, "H")[0], is_hit)
            )
    for key, group in group_by(shots, lambda shot: shot[0]).items():
        _, quantities, hits = zip(*group)
        yield *key, len(group), sum(quantities), sum(hits), 100 * sum(hits) / len(group)


def engagement_groups(tables):
    for folder, frames in group_by(whole(tables, 2, 3, 4), lambda f: f.folder).items():
        pairs = {frozenset((f.id(12), f.id(18))) for f in frames}
        edges = [pair for pair in pairs if len(pair - {"0:0:0"}) == 2]
        components = []
        for edge in edges:
            connected = [component for component in components if component & edge]
            components = [
                component for component in components if not component & edge
            ] + [edge.union(*connected)]
        for component in components:
            for entity in component:
                yield folder, entity, min(component), len(component), sum(
                    entity in edge for edge in edges
                )


def radio_net_usage(tables):
    frequency_by_radio, signals = {}, []
    for f in whole(tables, 25, 26):
        radio = f.folder, f.raw[12:20]
        if f.pdu_type == 25:
            frequency_by_radio[radio] = f.get(72, "q")[0]
        else:
            sample_rate, bits, samples = f.get(24, "IHH")
            net = f.folder, frequency_by_radio.get(radio, -1)
            signals.append(
                (net, radio, bits // 8, samples / sample_rate if sample_rate else 0.0)
            )
    for net, net_signals in group_by(signals, lambda signal: signal[0]).items():
        _, radios, sizes, seconds = zip(*net_signals)
        yield *net, len(net_signals), len(set(radios)), sum(sizes), sum(seconds)


def knowledge_picture(tables):
    unit_states = {}
    for f in valid_messages(tables):
        if f.destroyed and (f.folder, *f.destroyed) in unit_states:
            unit_states[f.folder, *f.destroyed][-1] = True
        if f.update:
            key = f.folder, f.update.group, f.update.unit
            count, _, *position, _ = unit_states.get(key, [0, *[None] * 5])
            position = f.update.place if f.update.located else position
            unit_states[key] = [count + 1, f.update.pertinence, *position, False]
    return [(*key, *state) for key, state in unit_states.items()]
