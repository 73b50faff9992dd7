"""Toxicity scoring with a sentence-level support vector machine (SVM).

The kernel between two sentences is the sum of a subsequence kernel over their word pairs, using a
Nystroem approximation with landmark words (Williams and Seeger, 2001). Inserting letters into a
toxic word only weakens its match. Other characters within a word are ignored, and space-separated
letters are merged into one word. A text's score combines all its toxic sentences with the top few
remaining ones. Clean sentences offset an accidental match, but their effect is capped.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.llm.arrays import (
    segment_argmax,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
    to_list_array,
)
from sandtable.llm.corpus import (
    annotate,
    select_docs_with_id,
    settle,
    cleanup_intermediates,
)
from sandtable.llm.string_kernel import SLOT_BITS, SLOTS, SubsequenceKernel
from sandtable.llm.svm import fit_sigmoid, fit_svm, sigmoid, compute_whitening_matrix
from sandtable.llm.texts import Words, split_batches, extract_substrings

_BATCH_BYTES = 8 << 20
_MAX_SENTENCE_WORDS = 12
_MAX_WORD_BYTES = 96
_OVERLAP_BYTES = 24
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_PRIOR_TEXTS = 3
_TOP_K_SENTENCES = 6
_MAX_MITIGATING_SENTENCES = 128
_STEEPNESS = 4.0
_MIN_SUPPORT = 20
_FOREIGN_LETTER = "ʬ"
_CLEAN_MARGIN = -0.8
_COMPARABLE_THRESHOLD = 0.5
_CLEAN_SENTENCES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """SVM weights over the kernel features, plus calibration coefficients that compute a text's
    log-odds from its log toxic sentence count, its log clean sentence count and an intercept.
    """

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def with_odds(self, factor: float) -> "ToxicityModel":
        """Return a copy that multiplies every text's odds of being toxic by ``factor``."""
        return replace(self, calibration=self.calibration + [0, 0, math.log(factor)])


@cleanup_intermediates(keep_last=False)
def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    landmarks: int = 512,
    cost: float = 1.0,
    passes: int = 2,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic``), using at most ``max_examples`` texts per class.

    A labelled text may be one sentence or a whole document. Every sentence of a clean text is
    clean. A toxic text's label applies to its top-scoring sentence and a few others with similar
    scores (multiple-instance learning, after Andrews et al., 2002). In each of the ``passes``,
    Spark selects the examples' top-scoring sentences and the SVM is fitted to them.

    Null labels and ids are ignored, and a document is toxic if any of its labels is. Unless both
    classes contain words, the model scores every text as the fraction of toxic labels.
    """
    docs = select_docs_with_id(docs)
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = settle(labels.join(docs, "doc_id", "left_semi"))
    class_counts = Counter(dict(labels.groupBy("toxic").count().collect()))
    toxic, clean = (
        labels.filter(class_filter).orderBy(F.xxhash64("doc_id")).limit(max_examples)
        for class_filter in ("toxic", "NOT toxic")
    )
    examples = docs.join(F.broadcast(toxic.union(clean)), "doc_id").select(
        "text", "toxic"
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    examples = settle(examples.repartition(num_partitions, "text").distinct())

    model = _build_initial_model(examples, kernel)
    clean = set()
    for _ in range(passes):
        toxic, new_clean = _select_training_sentences(examples, model)
        clean |= new_clean
        if not (toxic and clean):
            return model.with_odds(
                max(class_counts[True], 1e-12) / max(class_counts[False], 1e-6)
            )
        model = _fit(sorted(toxic), sorted(clean), kernel, landmarks, cost)
    downsampling = {
        label: max(count / max_examples, 1) for label, count in class_counts.items()
    }
    return _calibrate(examples, model).with_odds(
        downsampling[True] / downsampling[False]
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the most toxic ``sentence`` and ``word`` to each row.

    A text that is null or has no words is scored as an empty sentence, with a null ``sentence``
    and ``word``. Sentences are scored in chunks of 12 words, and words in chunks of 96 bytes that
    overlap by 24, so a toxic word stays intact in at least one chunk. A word counts once per
    sentence, and ties go to the first. Only ``text`` is read, and duplicate rows get identical
    results. Adding a toxic sentence never lowers a text's score, regardless of its length.
    Existing columns with the three output names are replaced. Empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        top_sentences, features = _score_sentences(texts, model)
        top_sentences = top_sentences.filter(pc.equal(top_sentences["rank"], 0))
        rows = pc.index_in(np.arange(len(texts)), top_sentences["row"])
        scores = pa.array(sigmoid(features @ model.calibration))
        return [
            scores,
            top_sentences["sentence"].take(rows),
            top_sentences["word"].take(rows),
        ]

    return annotate(
        docs, score_batch, "score double, sentence string, word string", _BATCH_BYTES
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into words, merging runs of three or more single characters into one word."""
    words = Words.of(texts)
    lead_bytes = words.data[words.starts]
    second_pos = (
        words.starts
        + 1
        + (lead_bytes >= 0xC0)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )
    is_single = (words.ends - second_pos <= 1) & (words.data[second_pos] < ord("0"))
    middle_indices = (
        np.flatnonzero(is_single[:-2] & is_single[1:-1] & is_single[2:]) + 1
    )
    text_ids = np.searchsorted(
        words.offsets, [middle_indices - 1, middle_indices + 1], side="right"
    )
    middle_indices = middle_indices[text_ids[0] == text_ids[1]]
    is_boundary = np.ones(len(is_single) + 1, bool)
    is_boundary[middle_indices] = is_boundary[middle_indices + 1] = False
    starts = words.starts[is_boundary[:-1]]
    ends = words.ends[is_boundary[1:]]
    offsets = counts_to_offsets(is_boundary)[words.offsets]
    return _split_long_words(replace(words, starts=starts, ends=ends, offsets=offsets))


def _split_long_words(words: Words) -> Words:
    """Split long words, such as unspaced text, into overlapping chunks on character boundaries."""
    stride = _MAX_WORD_BYTES - _OVERLAP_BYTES
    chunk_counts = np.maximum(
        -((words.starts + _OVERLAP_BYTES - words.ends) // stride), 1
    )
    starts = (
        np.repeat(words.starts, chunk_counts) + concat_ranges(0, chunk_counts) * stride
    )
    ends = starts + _MAX_WORD_BYTES
    word_offsets = counts_to_offsets(chunk_counts)
    ends[word_offsets[1:] - 1] = words.ends
    for boundaries in (starts, ends):
        while (is_continuation_byte := words.data[boundaries] >> 6 == 0b10).any():
            boundaries -= is_continuation_byte
    return replace(words, starts=starts, ends=ends, offsets=word_offsets[words.offsets])


def _sentence_offsets(words: Words) -> np.ndarray:
    is_boundary = np.append(
        True, np.isin(words.data[words.ends - 1], _SENTENCE_TERMINATORS)
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    offsets = np.flatnonzero(is_boundary)
    is_boundary[:-1] = concat_ranges(0, np.diff(offsets)) % _MAX_SENTENCE_WORDS == 0
    return np.flatnonzero(is_boundary)


def _score_sentences(
    texts: pa.Array, model: ToxicityModel
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each text's top sentences by ``row`` and ``rank``, and its calibration features."""
    dense_weights = np.zeros(SLOTS, np.float32)
    dense_weights[model.slots] = model.weights
    words = _tokenize(texts)
    tokens = extract_substrings(
        words.data, words.starts, words.ends
    ).dictionary_encode()
    codes = tokens.indices.to_numpy()
    sentence_offsets = _sentence_offsets(words)
    word_scores = model.kernel.project(tokens.dictionary, dense_weights)[codes]
    margins = (
        reduce_segments(
            np.add,
            word_scores * _mark_distinct_codes(sentence_offsets, codes),
            sentence_offsets,
        )
        + model.bias
    )

    text_offsets = np.searchsorted(sentence_offsets, words.offsets)
    counts = np.minimum(np.diff(text_offsets), _TOP_K_SENTENCES)
    rows = offsets_to_segment_ids(counts_to_offsets(counts))
    ranks = concat_ranges(0, counts)
    top_indices = np.lexsort([-margins, offsets_to_segment_ids(text_offsets)])[
        text_offsets[rows] + ranks
    ]
    bounds = words.starts[sentence_offsets[:-1]], words.ends[sentence_offsets[1:] - 1]
    columns = {
        "row": rows,
        "rank": ranks,
        "margin": margins[top_indices],
        "sentence": extract_substrings(words.data, *bounds).take(top_indices),
        "word": tokens.dictionary.take(
            codes[segment_argmax(word_scores, sentence_offsets)[top_indices]]
        ),
    }
    top_margins = np.full((len(texts), _TOP_K_SENTENCES), _CLEAN_MARGIN)
    top_margins[rows, ranks] = np.maximum(margins[top_indices], _CLEAN_MARGIN)
    borderline_counts = (sigmoid(_STEEPNESS * top_margins) * (top_margins <= 0)).sum(
        axis=1
    )
    confidence = sigmoid(_STEEPNESS * margins.astype(np.float64))
    toxic_counts = reduce_segments(np.add, confidence * (margins > 0), text_offsets)
    clean_counts = np.diff(counts_to_offsets(margins <= 0)[text_offsets])
    log_counts = np.log(
        [
            toxic_counts + borderline_counts,
            clean_counts.clip(1, _MAX_MITIGATING_SENTENCES),
        ]
    )
    return pa.record_batch(columns), np.column_stack([*log_counts, np.ones(len(texts))])


def _mark_distinct_codes(offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first occurrence of each code in each segment."""
    mask = np.zeros(len(codes), bool)
    keys = offsets_to_segment_ids(offsets) << 32 | codes
    order = np.argsort(keys, kind="stable")
    mask[order[run_offsets(keys[order])[:-1]]] = True
    return mask


def _select_training_sentences(
    examples: DataFrame, model: ToxicityModel
) -> tuple[set, set]:
    """Return the toxic and clean training sentences, each paired with its top-scoring word."""

    def select_top_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            top_sentences, _ = _score_sentences(batch["text"], model)
            ranks = top_sentences["rank"].to_numpy()
            raw_scores = top_sentences["margin"].to_numpy() - model.bias
            threshold = (
                raw_scores[np.arange(len(ranks)) - ranks] * _COMPARABLE_THRESHOLD
            )
            is_toxic = np.asarray(batch["toxic"])[top_sentences["row"]]
            is_selected = (ranks == 0) | (
                (raw_scores > threshold) & (is_toxic | (ranks < _CLEAN_SENTENCES))
            )
            yield top_sentences.select(["sentence", "word"]).append_column(
                "toxic", is_toxic
            ).filter(is_selected)

    schema = "sentence string, word string, toxic boolean"
    rows = examples.mapInArrow(select_top_sentences, schema).collect()
    return {row[:2] for row in rows if row["toxic"]}, {
        row[:2] for row in rows if not row["toxic"]
    }


def _calibrate(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    def extract_features(texts: pa.Array) -> list[pa.Array]:
        _, features = _score_sentences(texts, model)
        return [
            to_list_array(
                np.arange(len(texts) + 1) * features.shape[1], features.ravel()
            )
        ]

    annotated = annotate(
        examples, extract_features, "evidence array<double>", _BATCH_BYTES
    )
    features, is_toxic = map(
        np.array, zip(*sorted(annotated.select("evidence", "toxic").collect()))
    )
    weights = fit_sigmoid(features, is_toxic)
    if weights[1] > 0:
        # Length may offset an accidental match, but must not make a long text toxic by itself.
        weights = fit_sigmoid(features * [1, 0, 1], is_toxic)
    return replace(model, calibration=weights)


def _build_initial_model(
    examples: DataFrame, kernel: SubsequenceKernel
) -> ToxicityModel:
    """Build a seed model from the character n-grams that are overrepresented in toxic texts."""
    ngram_kernel = SubsequenceKernel((max(kernel.lengths),), max_gap=0)

    def count_texts_per_slot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            rows = offsets_to_segment_ids(words.offsets)
            features = ngram_kernel.features(
                extract_substrings(words.data, words.starts, words.ends)
            )
            packed_keys = [
                rows[word_ids] << SLOT_BITS | slots for word_ids, slots, _ in features
            ]
            rows, slots = np.divmod(
                np.unique(np.concatenate([rows[:0], *packed_keys])), SLOTS
            )
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            slots, codes, text_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            toxic = np.bincount(codes[toxic], minlength=len(slots))
            yield pa.record_batch({"slot": slots, "texts": text_counts, "toxic": toxic})

    counts = examples.mapInArrow(
        count_texts_per_slot, "slot long, texts long, toxic long"
    )
    counts = counts.groupBy("slot").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    # Leave one toxic text out, or every rare word in a toxic text would look toxic itself.
    lift = (F.col("toxic") - 1 - (F.col("texts") - 1) * base_rate) / (
        F.col("texts") + _PRIOR_TEXTS
    )
    slot_weights = (
        counts.filter(lift > 0).select("slot", F.pow(lift, 4).alias("weight")).toArrow()
    )
    return ToxicityModel(
        ngram_kernel, slot_weights["slot"].to_numpy(), slot_weights["weight"].to_numpy()
    )


def _augment_with_obfuscation(toxic_examples: list[tuple[str, str]]) -> Iterator[str]:
    """Yield the sentences, inserting a foreign letter in every third use of a common toxic word."""
    total_counts = Counter(word for _, word in toxic_examples)
    running_counts = Counter()
    for sentence, word in toxic_examples:
        running_counts[word] += 1
        if total_counts[word] >= _MIN_SUPPORT and running_counts[word] % 3 == 0:
            insert_at = running_counts[word] // 3 % len(word)
            sentence = sentence.replace(
                word, f"{word[:insert_at]}{_FOREIGN_LETTER}{word[insert_at:]}"
            )
        yield sentence


def _fit(
    toxic_examples: list[tuple[str, str]],
    clean_examples: list[tuple[str, str]],
    kernel: SubsequenceKernel,
    landmarks: int,
    cost: float,
) -> ToxicityModel:
    """Fit the SVM to (sentence, top word) pairs, using the most common top words as landmarks."""
    toxic_counts = Counter(word.lower().strip(".,!?") for _, word in toxic_examples)
    clean_counts = Counter(word.lower().strip(".,!?") for _, word in clean_examples)
    landmark_words = toxic_counts.most_common(max(landmarks * 2 // 3, 1))
    landmark_words = pa.array(
        [
            word
            for word, _ in landmark_words
            + clean_counts.most_common(landmarks - len(landmark_words))
        ]
    )
    whitening = compute_whitening_matrix(
        kernel.between(
            landmark_words, np.arange(len(landmark_words) + 1), landmark_words
        )
    )

    words = _tokenize(
        pa.array(
            [
                *_augment_with_obfuscation(toxic_examples),
                *(sentence for sentence, _ in clean_examples),
            ]
        )
    )
    tokens = extract_substrings(words.data, words.starts, words.ends)
    is_distinct = _mark_distinct_codes(
        words.offsets, tokens.dictionary_encode().indices.to_numpy()
    )
    features = (
        kernel.between(
            tokens.filter(is_distinct),
            counts_to_offsets(is_distinct)[words.offsets],
            landmark_words,
        )
        @ whitening
    )
    weights, bias = fit_svm(
        features, np.arange(len(features)) < len(toxic_examples), cost
    )
    dense_weights = kernel.combine(landmark_words, whitening @ weights)
    slots = np.flatnonzero(dense_weights)
    return ToxicityModel(kernel, slots, dense_weights[slots], bias)
