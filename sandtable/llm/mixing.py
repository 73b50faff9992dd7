"""Data mixing for a curriculum whose source weights change during training.

A source's weight schedule defines the rate at which its words are sampled as training progresses
from 0 to 1. The schedule's integral gives the source's share of the mix, and the inverse of its
cumulative integral gives each document's position in training. All logic uses Spark SQL
expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.llm.corpus import WORD_PATTERN, settle, utf8_text, unit_hash
from sandtable.operators.ordered import (
    RunningSum,
    add_global_row_number,
    add_running_aggregates,
)

_QUEUE_ORDER = ["turn", "doc_id"]
_USAGE_COLUMNS = ["doc_id", "source", "size", "epoch", "through"]


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each document's ``doc_id``, ``source`` and ``size`` in words.

    Null text has size 0, and a null source is treated as a regular source. Rows are deduplicated
    by id, and rows with a null id are dropped.
    Very long texts are not truncated, and an empty input returns no rows.
    """
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.regexp_count(utf8_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    ).filter(F.col("doc_id").isNotNull())
    largest = F.max(F.struct("size", "source")).alias("row")
    return settle(
        doc_sizes.groupBy("doc_id")
        .agg(largest)
        .select("doc_id", "row.source", "row.size")
    )


def compute_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float = 1.0, max_epochs: int = 1
) -> DataFrame:
    """Return each source's ``documents``, ``source_size``, ``weights`` and ``target`` in words,
    backed by a materialized table.

    ``schedules`` has a ``source`` and its ``weights`` at evenly spaced points from the start to
    the end of training, linearly interpolated in between. A single weight is a constant schedule.
    Null and negative weights are treated as 0, as are those of a source without a schedule.

    ``budget`` times the corpus size is allocated to the sources in proportion to the integrals of
    their schedules. Each target is capped at ``max_epochs`` times its source's size, and the excess
    is redistributed to the other sources up to their own caps.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights = schedules.groupBy("source").agg(F.max("weights").alias("weights"))
    weights = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weights = F.when(F.size(weights) > 1, weights).otherwise(
        F.array_repeat(F.coalesce(F.get(weights, 0), F.lit(0.0)), 2)
    )
    sources = _join_on_source(source_sizes, source_weights, "left").withColumn(
        "weights", weights
    )
    share = F.element_at(_running_integral(), -1) / (F.size("weights") - 1)
    sources = settle(sources.withColumn("share", share))

    cap = (F.col("source_size") * max_epochs).cast("double")
    water_level = _solve_water_level(sources, cap, budget)
    return sources.withColumn(
        "target", F.least(cap, F.col("share") * water_level)
    ).drop("share")


def build_schedule(
    doc_sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return one row per use of a document: ``doc_id``, ``source``, ``size``, zero-based ``epoch``,
    ``position`` between 0 and 1, and ``step``, its one-based rank in the training order.

    Each source cycles through its documents in a fixed order determined by ``seed``. Whole
    documents are selected for as long as they fit the target. The remaining gap is filled with
    unused documents from the last epoch, largest first, so a source misses its target by at most
    half of any document left out of that epoch. Empty documents are never used. Ties are broken by
    the smaller id.
    """
    # Split a source of n documents into sqrt(n) chunks so its running sum is not left to one task.
    chunk_counts = targets.select("source", F.ceil(F.sqrt("documents")).alias("chunks"))
    shuffled = _join_on_source(
        doc_sizes.filter(F.col("size") > 0), chunk_counts
    ).withColumns(
        {"turn": unit_hash("doc_id", F.lit(seed)), "queue": F.struct("source")}
    )
    shuffled = shuffled.withColumn("chunk", F.floor(F.col("turn") * F.col("chunks")))
    ordered_docs = add_running_aggregates(
        shuffled, ["queue"], "chunk", _QUEUE_ORDER, through=RunningSum("size")
    )
    ordered_docs = settle(
        _join_on_source(ordered_docs, targets.select("source", "source_size", "target"))
    )

    last_epoch = F.floor(
        (F.col("target") - F.col("through")) / F.col("source_size")
    ).cast("int")
    within_target = ordered_docs.filter(last_epoch >= 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    usage = within_target.select(*_USAGE_COLUMNS).union(
        _select_gap_fillers(ordered_docs).select(*_USAGE_COLUMNS)
    )
    usage = _join_on_source(usage, targets.withColumn("integral", _running_integral()))
    midpoint = F.col("through") - F.col("size") / 2
    fraction = (midpoint + F.col("epoch") * F.col("source_size")) / F.col("target")
    positioned = usage.select(
        "doc_id",
        "source",
        "size",
        "epoch",
        _demand_quantile(fraction).alias("position"),
    )
    return add_global_row_number(
        settle(positioned), ["position", "doc_id", "epoch"], "step"
    )[0]


def sort_by_schedule(
    docs: DataFrame, schedule: DataFrame, step_as: str | None = None
) -> DataFrame:
    """Return the rows of ``docs`` once per use in a ``build_schedule`` result, range-sorted by step.

    If ``step_as`` is set, the step is written to that column, replacing any existing one.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row")).dropDuplicates(["doc_id"])
    rows = rows.join(schedule.select("doc_id", "step"), "doc_id").orderBy("step")
    if step_as:
        rows = rows.withColumn("row", F.col("row").withField(step_as, F.col("step")))
    return rows.select("row.*")


def summarize_usage(
    doc_sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each document's ``size``, ``source_size``, ``target``, words ``taken`` and ``steps``."""
    steps = schedule.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    summary = _join_on_source(doc_sizes, targets).join(steps, "doc_id", "left")
    summary = summary.withColumn("steps", F.coalesce("steps", F.array()))
    words_used = (F.col("size") * F.size("steps")).alias("taken")
    return summary.select(
        "doc_id", "size", "source_size", "target", words_used, "source", "steps"
    )


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    right = right.withColumnRenamed("source", "of_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("of_source")), how).drop(
        "of_source"
    )


def _select_gap_fillers(ordered_docs: DataFrame) -> DataFrame:
    """Select documents out of order to fill the gap at the end of each source's last ``epoch``.

    Selection uses a histogram of document sizes. A gap is smaller than the document that did not
    fit, so a source's histogram has fewer entries than twice that document's word count.
    """
    remainder = F.col("target") % F.col("source_size")
    size = F.col("size")
    unused = ordered_docs.filter(F.col("through") > remainder)
    gaps = unused.groupBy("queue").agg(
        F.max(remainder - F.col("through") + size).alias("gap")
    )
    size_counts = unused.groupBy("queue", "size").count().join(gaps, "queue")
    size_counts = size_counts.filter(size < 2 * F.col("gap")).groupBy("queue", "gap")
    size_counts = size_counts.agg(
        F.sort_array(F.collect_list(F.struct("size", "count")), False).alias("stock")
    )
    quotas = settle(
        size_counts.select(
            "queue", F.inline(_greedy_fill(F.col("stock"), F.col("gap")))
        )
    )

    candidates = unused.join(quotas, ["queue", "size"])
    candidates = add_running_aggregates(
        candidates, ["queue", "size"], "chunk", _QUEUE_ORDER, words=RunningSum("size")
    )
    return candidates.filter(F.col("words") <= F.col("wanted") * size).withColumns(
        {
            "epoch": F.round((F.col("target") - remainder) / F.col("source_size")).cast(
                "int"
            ),
            "through": F.round(remainder - F.col("gap")).cast("long") + F.col("words"),
        }
    )


def _greedy_fill(size_counts: Column, gap: Column) -> Column:
    """Return the number of documents ``wanted`` of each ``size``, and the ``gap`` before adding them.

    Sizes are processed in descending order, taking as many documents of each as fit. Overshooting
    by one final document is preferred if it gives a smaller error.
    """

    def merge(acc: Column, entry: Column) -> Column:
        size, undershoot = entry["size"], acc["short"]
        num_fitting = F.least(entry["count"], F.floor(undershoot["miss"] / size))

        def add_documents(num_docs: Column) -> Column:
            pick = F.struct(
                size.alias("size"),
                num_docs.alias("wanted"),
                undershoot["miss"].alias("gap"),
            )
            picks = F.when(num_docs > 0, F.array_append(undershoot["picks"], pick))
            return make_solution(
                F.abs(undershoot["miss"] - num_docs * size),
                picks.otherwise(undershoot["picks"]),
            )

        excess = (num_fitting + 1) * size - undershoot["miss"]
        is_closer = (num_fitting < entry["count"]) & (excess < acc["over"]["miss"])
        overshoot = F.when(is_closer, add_documents(num_fitting + 1)).otherwise(
            acc["over"]
        )
        return F.struct(
            add_documents(num_fitting).alias("short"), overshoot.alias("over")
        )

    def make_solution(error: Column, picks: Column) -> Column:
        return F.struct(error.alias("miss"), picks.alias("picks"))

    def select_best(acc: Column) -> Column:
        undershoot, overshoot = acc["short"], acc["over"]
        return F.when(overshoot["miss"] < undershoot["miss"], overshoot).otherwise(
            undershoot
        )["picks"]

    initial = make_solution(
        gap, F.array().cast("array<struct<size long, wanted long, gap double>>")
    )
    return F.aggregate(
        size_counts,
        F.struct(initial.alias("short"), initial.alias("over")),
        merge,
        select_best,
    )


def _running_integral() -> Column:
    """Return the cumulative trapezoidal integral of ``weights``, with unit spacing between points."""
    weights = F.col("weights")
    return F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1),
        F.array(F.lit(0.0)),
        lambda areas, i: F.array_append(
            areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )


def _demand_quantile(fraction: Column) -> Column:
    """Return the position at which a source's cumulative weight reaches ``fraction`` of its total."""
    weights = F.col("weights")
    integral = F.col("integral")
    area = fraction * F.element_at(integral, -1)
    num_segments = F.size(weights) - 1
    segment = F.least(F.size(F.filter(integral, lambda x: x <= area)), num_segments) - 1
    residual = area - integral[segment]
    start = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve start * x + slope * x^2 / 2 = residual, in a form that is stable for a flat segment.
    root = F.try_divide(
        2 * residual,
        start + F.sqrt(F.greatest(start**2 + 2 * slope * residual, F.lit(0))),
    )
    return (segment + F.least(root, F.lit(1.0))) / num_segments


def _solve_water_level(sources: DataFrame, cap: Column, budget: float) -> float:
    """Use water-filling to find the words per unit share at which capped targets meet the budget."""
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("share") * level >= cap
        num_capped, remaining_budget, uncapped_share = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("share"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_share:
            return level
        level = max(level, remaining_budget / uncapped_share)
        prev_num_capped = num_capped
