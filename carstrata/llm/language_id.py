"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte, which are then mean-pooled per document. Texts are split
into segments of a few hundred bytes and processed in batches, so a text of any length is classified in full with
little memory. The model is trained on a bounded sample; inference needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carstrata.llm import gru
from carstrata.llm.buffers import Texts, as_strings
from carstrata.llm.documents import doc_id, text_or_empty
from carstrata.llm.training import Weights, balanced_sample, minimise
from carstrata.shipping import ship_package

UNDETERMINED = "und"
_SEGMENT_BYTES = 192
_SEGMENTS_PER_STEP = 512
_EXCERPT_CHARS = 1000
_TRAINING_BYTES, _TRAINING_SEQUENCES = 48, 96
_UPPER_CASE_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Training settings. Uses one excerpt from each of at most ``max_documents`` documents, balanced by language."""

    max_documents: int = 8000
    n_units: int = 16
    n_steps: int = 400
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label of each output class."""

    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. Empty texts get all zeros."""
        segments, text_indices = texts.cut(_SEGMENT_BYTES)
        starts = segments.offsets[:-1]
        lengths = segments.lengths
        sums = np.zeros((len(texts), len(self.languages)))
        # Batch segments of similar length together to minimise padding.
        length_order = np.argsort(lengths, kind="stable")
        for batch_start in range(0, len(segments), _SEGMENTS_PER_STEP):
            batch = length_order[batch_start : batch_start + _SEGMENTS_PER_STEP]
            byte_probs = gru.predict_position_probabilities(
                self.weights,
                _build_input_batch(texts.data, starts[batch], lengths[batch]),
            )
            np.add.at(sums, text_indices[batch], byte_probs.sum(axis=1).T)
        return np.minimum(sums / np.maximum(texts.lengths, 1)[:, None], 1.0)


def fit_language_model(
    documents: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and a letter in ``text``. Return an empty model if there are none."""
    text = text_or_empty()
    start = 1 + F.pmod(
        F.hash(text), F.greatest(F.length(text) - _EXCERPT_CHARS + 1, F.lit(1))
    )
    excerpt = F.substr(text, start, F.lit(_EXCERPT_CHARS))
    label = F.col("lang").cast("string")
    labelled = documents.filter(label.isNotNull()).select(
        doc_id(), excerpt.alias("text"), label.alias("label")
    )
    sample = balanced_sample(
        labelled, F.struct("doc_id", "text"), settings.max_documents
    )
    table = sample.filter(_has_letter(F.col("text"))).select("label", "text").toArrow()
    table = table.sort_by([("label", "ascending"), ("text", "ascending")])
    return _train(
        as_strings(table["text"].combine_chunks()), table["label"].to_pylist(), settings
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, and its mean-pooled probability ``score``.

    Predictions depend only on the text. If it is null or has no letters, or the model has no languages, the result
    is ``und`` with score 0. Ties are broken by language in code point order. Null and duplicate ids pass through.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return documents.select(doc_id(), undetermined.alias("found")).select(
            "doc_id", "found.*"
        )
    ship_package(documents.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(Texts.of(texts))
        predicted_languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_languages, probs.max(axis=1)], ["lang_pred", "score"]
        )

    prediction = F.when(
        _has_letter(text_or_empty()), predict_udf(text_or_empty())
    ).otherwise(undetermined)
    return documents.select(doc_id(), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _train(
    excerpts: list[str], labels: list[str], settings: LanguageTrainingSettings
) -> LanguageModel:
    """Train on random snippets of the excerpts. Some are upper-cased, as most corpora underrepresent upper case."""
    if not excerpts:
        return LanguageModel((), {})
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    texts = Texts.of(pa.array(excerpts + [excerpt.upper() for excerpt in excerpts]))
    rng = np.random.default_rng(settings.seed)
    text_lengths = texts.lengths

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(excerpts), size=_TRAINING_SEQUENCES)
        text_indices = batch + len(excerpts) * (
            rng.random(len(batch)) < _UPPER_CASE_FRACTION
        )
        lengths = np.minimum(text_lengths[text_indices], _TRAINING_BYTES)
        starts = texts.offsets[text_indices] + rng.integers(
            text_lengths[text_indices] - lengths + 1
        )
        return gru.gradients(
            weights, _build_input_batch(texts.data, starts, lengths), classes[batch]
        )

    initial_weights = gru.initial_weights(settings.n_units, len(languages), rng)
    return LanguageModel(
        tuple(languages),
        minimise(
            initial_weights,
            compute_batch_gradients,
            settings.n_steps,
            settings.learning_rate,
        ),
    )


def _build_input_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a padded input batch with one byte range per column."""
    positions = np.arange(lengths.max())[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.intp(gru.PAD),
    )
