"""Test model gradients against finite differences, and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from carstrata.llm import attention, gru
from carstrata.llm.buffers import Texts
from carstrata.llm.documents import in_fold
from carstrata.llm.language_id import (
    LanguageTrainingSettings,
    fit_language_model,
    identify_languages,
)
from carstrata.llm.quality_classifier import (
    QualityTrainingSettings,
    fit_quality_model,
    extract_passage_features,
    score_quality,
)
from carstrata.llm.queries import read_corpus_table, language_id, quality_classifier
from carstrata.llm.training import balanced_sample
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import make_edge_case_rows, make_documents_df, random_text

LABEL_TYPES = {"doc_id": "bigint", "label": "bigint"}


def assert_gradients(weights, gradients, loss_fn):
    """Assert that each gradient matches a central finite difference of the loss in a random direction."""
    for name, values in weights.items():
        step = 1e-6 * np.random.default_rng(1).normal(size=values.shape)
        loss_delta = loss_fn(weights | {name: values + step}) - loss_fn(
            weights | {name: values - step}
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            loss_delta / 2, rel=1e-4, abs=0
        ), name


def test_gru_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(0)
    weights = gru.initial_weights(5, 3, rng)
    symbols = rng.integers(256, size=(9, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[6:, 1] = gru.PAD

    def compute_loss(perturbed_weights):
        label_probs = gru.predict_position_probabilities(perturbed_weights, symbols)[
            labels, :, range(4)
        ].T
        return -np.log(label_probs[symbols != gru.PAD]).mean()

    assert_gradients(weights, gru.gradients(weights, symbols, labels), compute_loss)
    unpadded_probs = gru.predict_position_probabilities(weights, symbols[:6, 1:2])
    assert gru.predict_position_probabilities(weights, symbols)[
        :, :6, 1:2
    ] == pytest.approx(unpadded_probs)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(6, 4, rng)
    instances = rng.normal(size=(9, 6))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    sample_weights = np.array([1, 2, 0.5])

    def compute_loss(perturbed_weights):
        scores, _ = attention.score_bags(
            perturbed_weights, attention.encode(perturbed_weights, instances), offsets
        )
        return -sample_weights @ np.log(np.where(labels, scores, 1 - scores))

    assert_gradients(
        weights,
        attention.compute_gradients(
            weights, instances, offsets, labels, sample_weights
        ),
        compute_loss,
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 9 THEN 'rare' ELSE string(id % 9 = 0) END AS label"
    )
    sample = collect_sorted(balanced_sample(df, df.id, 600), "label", "id")
    label_counts = [
        sum(label == target_label for label, _ in sample)
        for target_label in ("rare", "true", "false")
    ]
    assert label_counts == [9, pytest.approx(200, abs=45), pytest.approx(200, abs=45)]
    assert (
        collect_sorted(balanced_sample(df.repartition(3), df.id, 600), "label", "id")
        == sample
    )


def test_assigns_folds_by_crc32_of_doc_id(spark):
    ids = [-5, 0, 7, 12, 2**40]
    actual = collect_sorted(
        make_documents_df(spark, zip([None, *ids])).select("doc_id", in_fold(2, 4))
    )
    assert actual == [
        (None, False),
        *((n, zlib.crc32(str(n).encode()) % 4 == 2) for n in ids),
    ]


def test_distinguishes_languages_that_differ_only_in_letter_order(spark):
    def make_text(seed, alphabet, n_words=20):
        rng = random.Random(seed)
        return " ".join(
            (alphabet * 3)[rng.randrange(5) :][: rng.randint(3, 8)]
            for _ in range(n_words)
        )

    alphabets = {"up": "abcdé", "down": "édcba"}
    rows = [
        (n, make_text(n, alphabet), None, lang)
        for n in range(60)
        for lang, alphabet in alphabets.items()
    ]
    invalid_rows = [(None, None, None, "never"), (1, "123", None, "never"), (2, "abc")]
    model = fit_language_model(
        make_documents_df(spark, rows + invalid_rows),
        LanguageTrainingSettings(n_steps=120),
    )
    assert model.languages == ("down", "up")

    mixed_text = (
        f"{make_text(1, alphabets['up'], 3000)} {make_text(2, alphabets['down'], 9000)}"
    )
    held_out_rows = [
        (1, make_text(99, "abcdé"), None, "down"),
        *[(2, make_text(99, "édcba"))] * 2,
        (None, mixed_text),
    ]
    predictions = collect_sorted(
        identify_languages(
            make_documents_df(
                spark, [*held_out_rows, (3, None), (4, ""), (5, "12 😀 !")]
            ),
            model,
        )
    )
    assert predictions == [
        (None, "down", pytest.approx(0.75, abs=0.05)),
        (1, "up", pytest.approx(1, abs=0.05)),
        *[(2, "down", pytest.approx(1, abs=0.05))] * 2,
        *((n, "und", 0) for n in (3, 4, 5)),
    ]


def test_attention_locates_spam_passage_from_document_labels_only(spark):
    def make_text(seed, is_clean, n_words=600):
        words = random_text(seed, n_words).split()
        spam_position = seed * 37 % 500
        return " ".join(
            words
            if is_clean
            else [*words[:spam_position], "$$$ BUY " * 60, *words[spam_position:]]
        )

    corpus_df = make_documents_df(
        spark,
        [(n, make_text(n, n % 2)) for n in range(200)]
        + make_edge_case_rows()[-1:]
        + [(None, None)],
    )
    labels_df = make_df(
        spark,
        LABEL_TYPES,
        [*((n, n % 2) for n in range(201)), (None, 1), (3, None), (4, 0), (5, 7)],
    )
    model = fit_quality_model(corpus_df, labels_df)

    held_out_texts = {n: make_text(n, n % 2, 3000) for n in range(300, 340)}
    for doc_id, score, passage_start in collect_sorted(
        score_quality(make_documents_df(spark, held_out_texts.items()), model)
    ):
        assert round(score) == doc_id % 2
        assert (
            doc_id % 2
            or "$$$" in held_out_texts[doc_id][passage_start : passage_start + 512]
        )
    scores = collect_sorted(
        score_quality(make_documents_df(spark, make_edge_case_rows()), model)
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score, _ in scores)


def test_training_uses_every_passage_of_long_documents(spark):
    # Append synthetic spam to the end of the first document.
    texts = [f"{random_text(0, 6000)} {'$$$ BUY ' * 60}", random_text(1, 6000)]
    labels_df = make_df(spark, LABEL_TYPES, [(0, 0), (1, 1)])
    model = fit_quality_model(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        QualityTrainingSettings(n_steps=1),
    )
    passages, _ = Texts.of(pa.array(texts)).cut(512)
    assert model.centre == pytest.approx(
        extract_passage_features(passages).mean(axis=0)
    )


def test_byte_budget_samples_whole_documents_and_keeps_minority_class(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "carstrata.llm.quality_classifier._train",
        lambda bags, training: bags.to_pylist(),
    )
    texts = [random_text(n, 3000)[:10_000] for n in range(22)]
    corpus_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_df(spark, LABEL_TYPES, [(n, int(n > 1)) for n in range(22)])
    bags = fit_quality_model(
        corpus_df, labels_df, QualityTrainingSettings(max_bytes=75_000)
    )
    assert [(bag["label"], bag["rate"]) for bag in bags] == [(0, 1)] * 2 + [
        (1, 0.25)
    ] * 5
    assert all(
        b"".join(bag["passages"]).decode() == texts[bag["doc_id"]] for bag in bags
    )
    with pytest.raises(ValueError, match="raise max_bytes"):
        fit_quality_model(
            corpus_df, labels_df, QualityTrainingSettings(max_bytes=15_000)
        )


def test_models_return_default_predictions_without_training_data(spark):
    corpus_df = make_documents_df(spark, [(1, "some text")])
    assert collect_sorted(
        identify_languages(corpus_df, fit_language_model(corpus_df))
    ) == [(1, "und", 0)]
    assert collect_sorted(
        score_quality(
            corpus_df, fit_quality_model(corpus_df, make_df(spark, LABEL_TYPES, []))
        )
    ) == [(1, 0.5, 0)]


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (language_id, "documents", "lang_pred = lang"),
        (quality_classifier, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, sample_archive, query, table, is_right
):
    held_out_df = (
        query(spark, sample_archive)
        .filter("held_out")
        .join(read_corpus_table(spark, sample_archive, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.97
