"""A multiple-instance quality classifier, trained on document-level labels and passage-level features.

Each text is split into passages, whose features are their byte, word and word-length distributions and repetition
rates. Gated attention learns which passages determine a document's label, so a low-quality passage isn't averaged
out by the surrounding text. The model is trained on a bounded sample; scoring needs no shuffle.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carstrata.llm import attention
from carstrata.llm.buffers import (
    Texts,
    counts_to_offsets,
    hash_adjacent_pairs,
    hash_runs,
    expand_group_indices,
)
from carstrata.llm.documents import doc_id, text_or_empty
from carstrata.llm.training import Weights, balanced_sample, minimise
from carstrata.shipping import ship_package
from carstrata.storage.scratch import materialize

_PASSAGE_BYTES = 512
_STEP_BYTES = 2**18
_WORD_BUCKETS, _WORD_LENGTHS = 128, 20
_N_FEATURES = 256 + _WORD_BUCKETS + _WORD_LENGTHS + 4
_BAGS_PER_STEP = 64


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Training settings. Uses all passages of at most ``max_documents`` documents, up to ``max_bytes`` of text in total.

    A document that exceeds the remaining byte budget is skipped entirely. Passage features take about four times
    as much memory as their text.
    """

    max_documents: int = 4000
    max_bytes: int = 2**25
    n_units: int = 24
    n_steps: int = 600
    learning_rate: float = 0.01
    weight_decay: float = 2e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights and the feature means used to centre the inputs."""

    weights: Weights
    centre: np.ndarray

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability of label 1 and the byte offset of its highest-attention passage."""
        passages, text_indices = texts.cut(_PASSAGE_BYTES)
        offsets = counts_to_offsets(np.bincount(text_indices))
        chunks = (
            extract_passage_features(chunk) - self.centre
            for _, chunk in passages.chunks(_STEP_BYTES)
        )
        encodings = np.concatenate(
            [attention.encode(self.weights, features) for features in chunks]
        )
        scores, attention_weights = attention.score_bags(
            self.weights, encodings, offsets
        )
        top_passages = np.lexsort((-attention_weights, text_indices))[offsets[:-1]]
        return scores, passages.offsets[top_passages] - texts.offsets[:-1]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingSettings = QualityTrainingSettings(),
) -> QualityModel:
    """Train a model to predict a document's ``label`` (0 or 1) from its text, joining ``labels`` on ``doc_id``.

    Other label values, null ids and unmatched labels are ignored. Ids are deduplicated by taking the minimum label
    and the minimum text. With no training data, the model scores every text 0.5.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("array<binary>")
    def split_passages_udf(texts: pa.Array) -> pa.Array:
        passages, text_indices = Texts.of(texts).cut(_PASSAGE_BYTES)
        offsets = counts_to_offsets(np.bincount(text_indices)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, passages.to_arrow().cast(pa.binary()))

    valid_labels = labels.select(doc_id(), F.col("label").cast("double")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    sample = balanced_sample(
        deduplicated_labels, F.col("doc_id"), settings.max_documents
    )
    texts = materialize(
        documents.select(doc_id(), text_or_empty())
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label", "rate", "draw")
        .agg(F.min("text").alias("text"))
    )
    selected = texts.select("doc_id", "text").join(
        F.broadcast(_limit_to_byte_budget(texts, settings.max_bytes)), "doc_id"
    )
    bags = selected.select(
        "doc_id", "label", "rate", split_passages_udf("text").alias("passages")
    )
    return _train(bags.toArrow().sort_by("doc_id"), settings)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``focus``, the byte offset of its highest-attention passage.

    The score depends only on the text and uses all its passages. A null text is treated as empty and scored as one
    empty passage. Ties go to the first passage. Null and duplicate ids pass through.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("score double, focus bigint")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            model.score(Texts.of(texts)), ["score", "focus"]
        )

    return documents.select(doc_id(), score_udf(text_or_empty()).alias("found")).select(
        "doc_id", "found.*"
    )


def extract_passage_features(passages: Texts) -> np.ndarray:
    """Return one feature row per passage. Frequencies are square-rooted to give rare bytes and words more weight."""
    data, n_passages = passages.data, len(passages)
    in_word = np.concatenate([[False], data > ord(" "), [False]])
    is_boundary = in_word[:-1] != in_word[1:]
    is_boundary[passages.offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    word_hashes = hash_runs(data, starts, ends)
    n_words = np.diff(starts.searchsorted(passages.offsets))
    word_to_passage = np.repeat(np.arange(n_passages), n_words)
    is_bigram = word_to_passage[:-1] == word_to_passage[1:]

    def compute_sqrt_frequencies(
        values: np.ndarray, n_bins: int, sizes: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(n_passages) * n_bins, sizes) + values
        counts = np.bincount(flat_indices, minlength=n_passages * n_bins).reshape(
            n_passages, n_bins
        )
        return np.sqrt(
            counts.astype(np.float32) / np.maximum(sizes, 1).astype(np.float32)[:, None]
        )

    def compute_word_fraction(passage_indices: np.ndarray) -> np.ndarray:
        return np.bincount(passage_indices, minlength=n_passages) / np.maximum(
            n_words, 1
        )

    def compute_duplicate_fraction(
        hashes: np.ndarray, passage_indices: np.ndarray
    ) -> np.ndarray:
        sorted_keys = np.sort(passage_indices << 32 | (hashes >> 32).astype(np.int64))
        return compute_word_fraction(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32
        )

    columns = [
        compute_sqrt_frequencies(data, 256, passages.lengths),
        compute_sqrt_frequencies(
            (word_hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS, n_words
        ),
        compute_sqrt_frequencies(
            np.minimum(ends - starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS, n_words
        ),
        compute_duplicate_fraction(word_hashes, word_to_passage)[:, None],
        compute_duplicate_fraction(
            hash_adjacent_pairs(word_hashes)[is_bigram], word_to_passage[1:][is_bigram]
        )[:, None],
        compute_word_fraction(
            word_to_passage[1:][is_bigram & (word_hashes[1:] == word_hashes[:-1])]
        )[:, None],
        passages.lengths[:, None] / _PASSAGE_BYTES,
    ]
    return np.hstack(columns, dtype=np.float32)


def _limit_to_byte_budget(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Fill the byte budget round-robin by label, returning ``doc_id``, ``label`` and the adjusted sampling ``rate``."""
    sizes = sample.select(
        "doc_id", "label", "rate", "draw", F.octet_length("text").alias("n_bytes")
    )
    rank_in_label = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "doc_id")
    )
    rows = sorted(
        sizes.withColumn("turn", rank_in_label).collect(),
        key=lambda row: (row.turn, row.label),
    )
    selected, remaining_bytes = [], max_bytes
    for row in rows:
        if row.n_bytes <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.n_bytes
    n_sampled, n_selected = (
        Counter(row.label for row in subset) for subset in (rows, selected)
    )
    if len(n_selected) < len(n_sampled):
        raise ValueError(
            f"{max_bytes} bytes leave no room for a document of each label; raise max_bytes"
        )
    adjusted = [
        (row.doc_id, row.label, row.rate * n_selected[row.label] / n_sampled[row.label])
        for row in selected
    ]
    return sample.sparkSession.createDataFrame(
        adjusted, "doc_id bigint, label double, rate double"
    )


def _train(bags: pa.Table, settings: QualityTrainingSettings) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    initial_weights = attention.init_weights(_N_FEATURES, settings.n_units, rng)
    if not bags.num_rows:
        return QualityModel(
            {name: np.zeros_like(values) for name, values in initial_weights.items()},
            np.zeros(_N_FEATURES),
        )
    passage_lists = bags["passages"].combine_chunks()
    bag_sizes = passage_lists.value_lengths().to_numpy()
    bag_offsets = counts_to_offsets(bag_sizes)
    features = np.concatenate(
        [
            extract_passage_features(chunk)
            for _, chunk in Texts.of(passage_lists.flatten()).chunks(_STEP_BYTES)
        ]
    )
    feature_means = features.mean(axis=0)
    features -= feature_means
    # Weight each document by the inverse of its label's sampling rate, so that scores remain calibrated probabilities.
    labels, sample_weights = bags["label"].to_numpy().astype(np.float32), 1 / bags[
        "rate"
    ].to_numpy().astype(np.float32)
    sample_weights /= sample_weights.mean() * _BAGS_PER_STEP

    def compute_batch_gradients(weights: Weights) -> Weights:
        # Upweight bags drawn more than once instead of copying them, so that a batch never exceeds the whole sample.
        batch, n_draws = np.unique(
            rng.integers(len(bag_sizes), size=_BAGS_PER_STEP), return_counts=True
        )
        bag_weights = sample_weights[batch] * n_draws.astype(np.float32)
        bag_indices, positions = expand_group_indices(bag_sizes[batch])
        instances = features[bag_offsets[batch][bag_indices] + positions]
        gradients = attention.compute_gradients(
            weights,
            instances,
            counts_to_offsets(bag_sizes[batch]),
            labels[batch],
            bag_weights,
        )
        return {
            name: gradient + settings.weight_decay * weights[name]
            for name, gradient in gradients.items()
        }

    return QualityModel(
        minimise(
            initial_weights,
            compute_batch_gradients,
            settings.n_steps,
            settings.learning_rate,
        ),
        feature_means,
    )
