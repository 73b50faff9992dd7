"""Find close encounters between entities of different forces using an exact grid join.

Each state belongs to one spatiotemporal cell and probes every cell within range. A probe is kept
only if the cell contains a higher force id whose bounding box is in range, so each pair is compared
at most once and states of the same force are never compared. Duplicate states are collapsed into
counts, and skewed cells are salted to spread them across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions.dis_text import id_text
from sandtable.functions.times import HOUR_MS, clock_difference, dis_timestamp_to_millis
from sandtable.functions.vectors import Vector
from sandtable.operators import recordings
from sandtable.operators.analysis.positions import decode_located_states
from sandtable.operators.hints import join_skewed
from sandtable.sources.scratch import materialize

MAX_DISTANCE_M = 100.0
MAX_GAP_MS = 5_000
STATES_PER_SALT = 2_000

# With cells four times the search radius, a state probes five cells on average instead of 81.
_CELL_SIZE_FACTOR = 4
_CELL_KEY = ["cell_x", "cell_y", "cell_z", "cell_clock", "session_folder"]
_STATE_COLUMNS = ["entity", "force_id", "clock", "x", "y", "z"]


def find_close_encounters(
    objects: DataFrame,
    max_distance_m: float = MAX_DISTANCE_M,
    max_gap_ms: int = MAX_GAP_MS,
    states_per_share: int = STATES_PER_SALT,
) -> DataFrame:
    """Return the count of close state pairs and minimum distance per session and entity pair."""
    files = recordings.files(objects, "DIS", "session_folder")
    states = materialize(
        decode_located_states(files, ["entity", "force_id", "pdu_timestamp"])
        .withColumn("clock", dis_timestamp_to_millis("pdu_timestamp"))
        .filter(F.isnotnull("clock"))
        .groupBy(*_STATE_COLUMNS, "session_folder")
        .agg(F.count("*").alias("copies"))
    )
    home_cell, probe_cells = _build_grid_cells(max_distance_m, max_gap_ms)
    host_states = states.withColumns(home_cell).withColumnsRenamed(
        {name: f"host_{name}" for name in (*_STATE_COLUMNS, "copies")}
    )
    cell_stats = host_states.groupBy(*_CELL_KEY, "host_force_id").agg(
        F.ceil(F.count("*") / states_per_share).alias("shares"),
        *[F.min(f"host_{axis}").alias(f"least_{axis}") for axis in "xyz"],
        *[F.max(f"host_{axis}").alias(f"greatest_{axis}") for axis in "xyz"],
    )
    salt = F.pmod(F.xxhash64(*[f"host_{name}" for name in _STATE_COLUMNS]), "shares")
    host_states = join_skewed(
        host_states, cell_stats, [*_CELL_KEY, "host_force_id"]
    ).withColumn("share", salt)

    probe_states = states
    for name, cells in probe_cells.items():
        probe_states = probe_states.withColumn(name, F.explode(cells))
    nearest_in_box = Vector(
        *(F.least(F.greatest(a, f"least_{a}"), f"greatest_{a}") for a in "xyz")
    )
    probe_states = (
        probe_states.join(cell_stats, _CELL_KEY)
        .filter("force_id < host_force_id")
        .filter(Vector.named().distance(nearest_in_box) <= max_distance_m)
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    )

    distance = Vector.named().distance(Vector.named("host_"))
    within_gap = F.abs(clock_difference("clock", "host_clock")) <= max_gap_ms
    directed_pairs = (
        probe_states.join(host_states, [*_CELL_KEY, "host_force_id", "share"])
        .filter(
            within_gap
            & (F.col("entity") != F.col("host_entity"))
            & (distance <= max_distance_m)
        )
        .groupBy("entity", "host_entity", "session_folder")
        .agg(
            F.expr("sum(copies * host_copies)").alias("meetings"),
            F.min(distance).alias("least"),
        )
    )
    entity_ids = id_text("entity"), id_text("host_entity")
    return directed_pairs.groupBy(
        "session_folder",
        F.least(*entity_ids).alias("entity_a"),
        F.greatest(*entity_ids).alias("entity_b"),
    ).agg(F.sum("meetings").alias("meetings"), F.min("least").alias("min_distance_m"))


def _build_grid_cells(
    max_distance_m: float, max_gap_ms: int
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build per-dimension expressions for a state's own cell and the array of cells in range."""
    # Pad the limits slightly so that rounding errors cannot exclude a neighbouring cell.
    radius_m = max_distance_m + 0.001
    radius_ms = max_gap_ms + 1
    num_time_buckets = max(HOUR_MS // (radius_ms * _CELL_SIZE_FACTOR), 1)
    grid = {axis: (radius_m, radius_m * _CELL_SIZE_FACTOR) for axis in "xyz"}
    grid["clock"] = (radius_ms, HOUR_MS / num_time_buckets)
    home_cell, probe_cells = {}, {}
    for name, (radius, cell_size) in grid.items():
        min_cell, own_cell, max_cell = (
            F.floor((F.col(name) + shift) / cell_size) for shift in (-radius, 0, radius)
        )
        home_cell[f"cell_{name}"], probe_cells[f"cell_{name}"] = own_cell, F.sequence(
            min_cell, max_cell
        )
    home_cell["cell_clock"] %= num_time_buckets
    wrapped_buckets = F.transform(
        probe_cells["cell_clock"],
        lambda bucket: F.pmod(bucket, F.lit(num_time_buckets)),
    )
    probe_cells["cell_clock"] = F.array_distinct(wrapped_buckets)
    return home_cell, probe_cells
