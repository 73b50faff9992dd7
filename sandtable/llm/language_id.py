"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character n-grams of all labelled texts and derives the continuation counts of
Chen and Goodman (1998). Each language's model is kept in memory as sorted arrays of hashes, and a
text is assigned the language with the lowest cross-entropy (bits per character). If the models
exceed ``HELD_GRAMS`` n-grams, they stay in a table and are loaded for scoring one shard of
languages at a time. Only a language that exceeds the limit on its own falls back to join-based
scoring, which computes the same cross-entropies.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    look_up,
    offsets_to_segment_ids,
    reduce_segments,
    rolling_hash,
    to_list_array,
)
from sandtable.llm.corpus import (
    annotate,
    settle,
    utf8_text,
    cleanup_intermediates,
    unit_hash,
    temp_column_name,
    with_struct_fields,
)
from sandtable.llm.texts import normalize_texts, split_batches, iter_slices
from sandtable.operators.hints import join_skewed
from sandtable.session import create_literal_df
from sandtable.sources.filesystem import escape_glob
from sandtable.sources.scratch import new_scratch_path

UNDETERMINED = "und"
HELD_GRAMS = 2_000_000

_CONTEXT = "left(gram, length(gram) - 1)"
_START = ord("^")
_CODE_POINTS = 0x110000
_FALLBACK_DISCOUNT = 0.75
_INVERSE_TEMPERATURES = 0.5 ** np.arange(12)
_MIN_CALIBRATION_TEXTS = 20
# Text length at which sampling noise and topic contribute equal variance to the cross-entropy.
_SHORT_TEXT_LENGTH = 200


@dataclass(frozen=True)
class CharacterModel:
    """Model of one language: discounted n-gram probabilities and context back-off weights."""

    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each row's last code point, given the preceding ones."""
        probability = np.full(len(ngrams), 1 / _CODE_POINTS)
        for start in reversed(range(ngrams.shape[1])):
            probability *= look_up(
                self.contexts, self.backoffs, _hash_ngrams(ngrams[:, start:-1]), 1
            )
            probability += look_up(
                self.grams, self.masses, _hash_ngrams(ngrams[:, start:]), 0
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and the calibration parameters for confidence scores and rejection.

    If the models are too large to keep in memory, the values of ``models`` are None and the
    n-grams are stored in ``table``, with columns ``lang``, ``gram`` and ``mass``.
    """

    order: int
    models: dict[str, CharacterModel | None]
    typical_bits: dict[str, float]
    tolerance: float = np.inf
    sharpness: float = 1.0
    table: DataFrame | None = None

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each in-memory model, and its length."""
        offsets, codes, ngrams = _extract_ngrams(texts, self.order)
        lengths = np.maximum(np.diff(offsets), 1)
        total_bits = [
            reduce_segments(np.add, model.bits(ngrams).take(codes), offsets)
            for model in self.models.values()
        ]
        return np.column_stack(total_bits) / lengths[:, None], lengths


@cleanup_intermediates(keep_last=False)
def train(
    docs: DataFrame,
    order: int = 4,
    max_grams: int | None = None,
    reject_rate: float = 0.01,
    calibration_share: float = 1 / 16,
) -> LanguageModels:
    """Train on all rows with non-null ``text`` and ``lang``, including duplicate rows.

    All n-grams are used by default. Pass ``max_grams`` for smaller, less accurate models: the
    rarest n-grams are pruned to fit, and their probability mass goes to the next lower order.

    Confidence and rejection are calibrated on a held-out ``calibration_share`` of the texts, so
    that about ``reject_rate`` of texts in a known language are rejected. With fewer than 20
    held-out texts, rejection is disabled. The final models are trained on all texts.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), utf8_text().alias("text")
    ).dropna()
    labelled = labelled.withColumn("aside", unit_hash("text") < calibration_share)
    counts = settle(
        labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, aside boolean, gram string, n long",
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(~F.col("aside"), F.col("n"))).alias("trial_n"),
        )
    )
    final_models = _estimate_models(counts.drop("trial_n"), order, max_grams)
    if final_models.table is not None:
        path = new_scratch_path(docs.sparkSession, "language-models")
        final_models.table.write.parquet(path)
        final_models = replace(
            final_models, table=docs.sparkSession.read.parquet(escape_glob(path))
        )
    train_counts = counts.select("lang", "gram", F.col("trial_n").alias("n")).dropna()
    calibration_models = _estimate_models(train_counts, order, max_grams)
    held_out = labelled.filter(
        F.col("aside") & F.col("lang").isin(list(calibration_models.models))
    )
    return replace(
        final_models, **_calibrate(held_out, calibration_models, reject_rate)
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected`` to each row.

    ``rejected`` is true if the cross-entropy exceeds the calibrated threshold for the predicted
    language. Texts that are null or contain no letters are labelled ``und`` and rejected with
    score 0, as are all texts if no language was trained. Ties resolve to the first language in
    code point order. Only ``text`` is read, and duplicate rows get identical results.
    Long texts are not truncated, and empty input returns no rows. Input columns with the same
    name as an output column are overwritten.
    """
    languages = pa.array([*models.models, UNDETERMINED])
    typical_bits = np.array(
        [models.typical_bits.get(lang, np.inf) for lang in models.models]
    )
    table, models = models.table, replace(models, table=None)

    def predict(texts: pa.Array, entropies: pa.Array | None = None) -> list[pa.Array]:
        scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scorable = scorable & bool(models.models)
        best_idx = np.full(len(texts), len(models.models))
        rejected = ~scorable
        scores, min_bits = np.zeros((2, len(texts)))
        if scorable.any():
            if entropies is None:
                bits, lengths = models.cross_entropies(texts.filter(scorable))
            else:
                bits, lengths = _unpack_entropies(entropies.filter(scorable))
            best_idx[scorable], min_bits[scorable] = bits.argmin(axis=1), bits.min(
                axis=1
            )
            scores[scorable] = _posterior(bits, lengths, models.sharpness).max(axis=1)
            excess = (min_bits[scorable] - typical_bits[best_idx[scorable]]) / np.sqrt(
                1 + _SHORT_TEXT_LENGTH / lengths
            )
            rejected[scorable] = excess > models.tolerance
        columns = [scores, np.ma.array(min_bits, mask=~scorable), rejected]
        return [languages.take(best_idx), *map(pa.array, columns)]

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    if table is None:
        return annotate(docs, predict, schema)

    @F.arrow_udf(schema)
    def predict_udf(texts: pa.Array, entropies: pa.Array) -> pa.Array:
        field_names = [field.split()[0] for field in schema.split(",")]
        return pa.StructArray.from_arrays(predict(texts, entropies), field_names)

    entropy_col = temp_column_name()
    scored = _with_entropies(docs, models, table, entropy_col)
    return with_struct_fields(
        scored, predict_udf.asNondeterministic()(utf8_text(), entropy_col)
    ).drop(entropy_col)


def _with_entropies(
    docs: DataFrame, models: LanguageModels, table: DataFrame, name: str
) -> DataFrame:
    """Add a struct column ``name`` with each text's per-language ``bits`` and its ``length``.
    For texts with no words, both fields are undefined and may be null."""
    join_key = temp_column_name()
    digest = F.unhex(F.sha2(utf8_text(), 256))
    entropies = _sharded_entropies(
        docs.select(digest, utf8_text()).toDF("digest", "text"), models, table
    )
    return join_skewed(
        docs.withColumn(join_key, digest),
        entropies.toDF(join_key, name),
        join_key,
        "left",
    ).drop(join_key)


@cleanup_intermediates(keep_last=True)
def _sharded_entropies(
    texts: DataFrame, models: LanguageModels, table: DataFrame
) -> DataFrame:
    """Compute ``entropies`` per ``digest``, with one pass over the texts per language shard."""
    model_sizes = Counter(dict(table.groupBy("lang").count().collect()))
    shard_dfs = []
    for shard_id, shard in enumerate(_shards(models.models, model_sizes)):
        score_fn = (
            _in_memory_entropies
            if model_sizes[shard[0]] <= HELD_GRAMS
            else _joined_entropies
        )
        shard_models = replace(models, models=dict.fromkeys(shard))
        scored = score_fn(texts, shard_models, table.filter(F.col("lang").isin(shard)))
        shard_dfs.append(
            scored.select("digest", F.lit(shard_id).alias("shard"), "entropies.*")
        )
    bits = F.flatten(F.sort_array(F.collect_set(F.struct("shard", "bits")))["bits"])
    entropies = F.struct(bits.alias("bits"), F.max("length").alias("length")).alias(
        "entropies"
    )
    return settle(reduce(DataFrame.union, shard_dfs).groupBy("digest").agg(entropies))


def _shards(languages: Iterable[str], model_sizes: Counter) -> list[list[str]]:
    """Split languages, in order, into shards that fit in memory or hold one oversized language."""
    shards, remaining_capacity = [], -1
    for lang in languages:
        if model_sizes[lang] > remaining_capacity:
            shards.append([])
            remaining_capacity = HELD_GRAMS
        shards[-1].append(lang)
        remaining_capacity -= model_sizes[lang]
    return shards


def _in_memory_entropies(
    texts: DataFrame, models: LanguageModels, table: DataFrame
) -> DataFrame:
    """Score texts with broadcast models of at most ``HELD_GRAMS`` n-grams, avoiding a shuffle."""
    arrow_table = table.toArrow()
    char_models = {
        lang: _build_character_model(
            arrow_table.filter(pc.field("lang") == lang), models.order
        )
        for lang in models.models
    }
    broadcast_models = texts.sparkSession.sparkContext.broadcast(
        replace(models, models=char_models)
    )

    def score_batch(text_batch: pa.Array) -> list[pa.Array]:
        bits, lengths = broadcast_models.value.cross_entropies(text_batch)
        return [
            to_list_array(np.arange(len(bits) + 1) * bits.shape[1], bits.ravel()),
            pa.array(lengths),
        ]

    try:
        scored = annotate(texts, score_batch, "bits array<double>, length long")
        return settle(
            scored.select("digest", F.struct("bits", "length").alias("entropies"))
        )
    finally:
        broadcast_models.destroy()


@cleanup_intermediates(keep_last=True)
def _joined_entropies(
    texts: DataFrame, models: LanguageModels, table: DataFrame
) -> DataFrame:
    """Score each distinct n-gram with joins, lowest order first, and aggregate by ``digest``."""
    order = models.order
    languages = F.array(*map(F.lit, models.models))

    def count_text_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            offsets, codes, ngrams = _extract_ngrams(batch["text"], order)
            packed_keys, n = np.unique(
                offsets_to_segment_ids(offsets) << 32 | codes, return_counts=True
            )
            ngram_strings = pa.array(
                ngrams.view(f"<U{order}").ravel().tolist(), pa.string()
            )
            columns = [
                batch["digest"].take(packed_keys >> 32),
                ngram_strings.take(packed_keys & 0xFFFFFFFF),
                n,
            ]
            yield pa.record_batch(columns, ["digest", "gram", "n"])

    def collect_lang_map(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        entries = F.collect_list(F.struct("lang", value_col))
        return df.groupBy(key_col).agg(F.map_from_entries(entries).alias(value_col))

    def interpolate(lower_order_prob: Column, lang: Column) -> Column:
        backoff, mass = (
            F.try_element_at(map_col, lang) for map_col in ("backoff", "mass")
        )
        return lower_order_prob * F.coalesce(backoff, F.lit(1)) + F.coalesce(
            mass, F.lit(0)
        )

    counts = settle(
        texts.mapInArrow(
            count_text_ngrams, "digest binary, gram string, n long"
        ).distinct()
    )
    uniform = F.array_repeat(F.lit(1 / _CODE_POINTS), len(models.models))
    scored = counts.select("gram").distinct().withColumn("p", uniform)
    for length in range(1, order + 1):
        level = table.filter(F.length("gram") == length)
        start = order - length + 1
        backoffs = level.groupBy("lang", F.expr(_CONTEXT).alias("context"))
        backoffs = backoffs.agg((1 - F.sum("mass")).alias("backoff"))
        masses = level.withColumnRenamed("gram", "tail")
        scored = scored.withColumn("context", F.substring("gram", start, length - 1))
        scored = join_skewed(
            scored, collect_lang_map(backoffs, "context", "backoff"), "context", "left"
        )
        scored = scored.withColumn("tail", F.substring("gram", start, length))
        scored = join_skewed(
            scored, collect_lang_map(masses, "tail", "mass"), "tail", "left"
        )
        scored = scored.select(
            "gram", F.zip_with("p", languages, interpolate).alias("p")
        )
    surprisals = [-F.log2(F.col("p")[index]) for index in range(len(models.models))]
    bits = F.array(
        *[F.sum(F.col("n") * surprisal) / F.sum("n") for surprisal in surprisals]
    )
    entropies = F.struct(bits.alias("bits"), F.sum("n").alias("length")).alias(
        "entropies"
    )
    return settle(join_skewed(counts, scored, "gram").groupBy("digest").agg(entropies))


def _unpack_entropies(entropies: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    bits = entropies.field("bits").flatten().to_numpy().reshape(len(entropies), -1)
    return bits, entropies.field("length").to_numpy()


def _letter_or_space(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes = hashes * GOLDEN_GAMMA + code_points
    return hashes


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text offsets, the index of the n-gram ending at each character, and unique n-grams."""
    offsets, code_points = normalize_texts(texts, _letter_or_space)
    padded = np.insert(code_points, np.repeat(offsets[:-1], order - 1), _START)
    starts = np.flatnonzero(padded[order - 1 :] != _START)
    codes, unique_idx = factorize(rolling_hash(padded, order).take(starts))
    return offsets, codes, padded[starts[unique_idx, None] + np.arange(order)]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, is_held_out in set(
            zip(batch["lang"].to_pylist(), batch["aside"].to_pylist())
        ):
            mask = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["aside"], is_held_out)
            )
            texts = batch["text"].filter(mask)
            for text_slice in iter_slices(texts):
                _, codes, ngrams = _extract_ngrams(texts[text_slice], order)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "aside": pa.repeat(is_held_out, len(ngrams)),
                        "gram": pa.array(
                            ngrams.view(f"<U{order}").ravel().tolist(), pa.string()
                        ),
                        "n": np.bincount(codes),
                    }
                )


def _estimate_models(
    counts: DataFrame, order: int, max_grams: int | None
) -> LanguageModels:
    """Estimate models from highest-order n-gram counts. Lower orders use continuation counts."""
    suffixes = F.array(
        *[F.substring("gram", start, order) for start in range(1, order)]
    )
    distinct_suffixes = counts.select(
        "lang", F.explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", F.substring("gram", 2, order)
    ).count()
    context_window = Window.partitionBy("lang", F.expr(_CONTEXT))
    ngrams = settle(
        counts.union(continuation_counts).withColumns(
            {"total": F.sum("n").over(context_window), "octave": F.ceil(F.log2("n"))}
        )
    )
    histogram = ngrams.groupBy("lang", F.length("gram"), "octave").count().collect()
    bucket_sizes = Counter(
        {(lang, length, bucket): count for lang, length, bucket, count in histogram}
    )
    min_bucket, num_ngrams = 0, bucket_sizes.total()
    while max_grams is not None and num_ngrams > max_grams:
        num_ngrams -= sum(
            row["count"] for row in histogram if row["octave"] == min_bucket
        )
        min_bucket += 1
    retained = ngrams.filter(F.col("octave") >= min_bucket).drop("octave")

    def estimate_discount(lang: str, length: int) -> float:
        n1 = bucket_sizes[lang, length, 0]
        n2 = bucket_sizes[lang, length, 1]
        return n1 / (n1 + 2 * n2) if n1 and n2 else _FALLBACK_DISCOUNT

    models = dict.fromkeys(sorted({row["lang"] for row in histogram}))
    lengths = range(1, order + 1)
    if num_ngrams > HELD_GRAMS:
        rows = [
            (lang, length, estimate_discount(lang, length))
            for lang in models
            for length in lengths
        ]
        discounts_df = create_literal_df(
            counts.sparkSession, rows, "lang string, length int, discount double"
        )
        table = retained.withColumn("length", F.length("gram"))
        table = table.join(F.broadcast(discounts_df), ["lang", "length"])
        table = table.selectExpr("lang", "gram", "(n - discount) / total AS mass")
        return LanguageModels(order, models, typical_bits={}, table=table)
    arrow_table = retained.toArrow()
    for lang in models:
        lang_ngrams = arrow_table.filter(pc.field("lang") == lang)
        discounts = np.array([estimate_discount(lang, length) for length in lengths])
        discounted_counts = (
            lang_ngrams["n"].to_numpy()
            - discounts[pc.utf8_length(lang_ngrams["gram"]).to_numpy() - 1]
        )
        masses = pa.array(discounted_counts / lang_ngrams["total"].to_numpy())
        models[lang] = _build_character_model(
            lang_ngrams.append_column("mass", masses), order
        )
    return LanguageModels(order, models, typical_bits={})


def _build_character_model(stored: pa.Table, order: int) -> CharacterModel:
    levels = []
    for length in range(1, order + 1):
        level = stored.filter(pc.utf8_length(pc.field("gram")) == length).sort_by(
            "gram"
        )
        code_points = (
            np.array(level["gram"].to_pylist(), f"<U{length}")
            .view("<u4")
            .reshape(-1, length)
        )
        levels.append(
            (
                _hash_ngrams(code_points),
                _hash_ngrams(code_points[:, :-1]),
                level["mass"].to_numpy(),
            )
        )
    ngram_hashes, context_hashes, masses = map(np.concatenate, zip(*levels))
    context_hashes, context_idx = np.unique(context_hashes, return_inverse=True)
    sort_idx = np.argsort(ngram_hashes)
    return CharacterModel(
        ngram_hashes[sort_idx],
        masses[sort_idx],
        context_hashes,
        1 - np.bincount(context_idx, masses),
    )


def _posterior(bits: np.ndarray, lengths: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp2(
        (bits.min(axis=1, keepdims=True) - bits) * lengths[:, None] * sharpness
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrate(held_out: DataFrame, models: LanguageModels, reject_rate: float) -> dict:
    """Fit each language's median cross-entropy, the rejection threshold, and the inverse
    temperature (``sharpness``) that minimizes log loss."""
    languages = pa.array(list(models.models), pa.string())
    if is_table_backed := models.table is not None:
        held_out = _with_entropies(held_out, models, models.table, "joined").filter(
            F.isnotnull("joined")
        )
        models = replace(models, table=None)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if is_table_backed:
                bits, lengths = _unpack_entropies(batch["joined"])
            else:
                bits, lengths = models.cross_entropies(batch["text"])
            label_idx = (
                np.arange(len(batch)),
                pc.index_in(batch["lang"], languages).to_numpy(),
            )
            label_probs = [
                _posterior(bits, lengths, sharpness)[label_idx]
                for sharpness in _INVERSE_TEMPERATURES
            ]
            losses = -np.log(np.column_stack(label_probs).clip(1e-12))
            offsets = np.arange(len(batch) + 1) * len(_INVERSE_TEMPERATURES)
            columns = [
                batch["lang"],
                bits[label_idx],
                lengths,
                to_list_array(offsets, losses.ravel()),
            ]
            yield pa.record_batch(columns, ["lang", "bits", "length", "losses"])

    schema = "lang string, bits double, length long, losses array<double>"
    scored = settle(
        held_out.mapInArrow(evaluate_batches, schema).filter(F.col("length") > 1)
    )
    losses = F.array(
        *[F.sum(F.col("losses")[i]) for i in range(len(_INVERSE_TEMPERATURES))]
    )
    lang_stats = scored.groupBy("lang").agg(
        F.count("*").alias("texts"),
        F.percentile_approx("bits", 0.5).alias("typical"),
        losses.alias("losses"),
    )
    summary = lang_stats.collect()
    if sum(row["texts"] for row in summary) < _MIN_CALIBRATION_TEXTS:
        return {}
    typical_bits = {row["lang"]: row["typical"] for row in summary}
    baseline = F.create_map(
        *[F.lit(item) for pair in typical_bits.items() for item in pair]
    )[F.col("lang")]
    excess = (F.col("bits") - baseline) / F.sqrt(
        1 + _SHORT_TEXT_LENGTH / F.col("length")
    )
    return {
        "typical_bits": typical_bits,
        "tolerance": scored.select(
            F.percentile_approx(excess, 1 - reject_rate)
        ).first()[0],
        "sharpness": _INVERSE_TEMPERATURES[
            np.sum([row["losses"] for row in summary], axis=0).argmin()
        ],
    }
