"""Tests for the toxicity classifier. All texts and placeholder insults are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hoplake.llm import queries, text_cnn, toxicity
from hoplake.llm.training_sample import (
    SampleLimits,
    sample_balanced_by_label,
    text_summary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    values,
)
from tests.support import create_df, table, collect_sorted_tuples

INSULTS = ["grobnik", "zwurgle", "plonkax", "fnordig"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_corpus(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.2) for _ in range(count)]
    texts = []
    for label in labels:
        words = generate_words(rng, "ta ne ri mo su ka le vi", 60) + rng.sample(
            INSULTS, label
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, labels


@pytest.fixture(scope="module")
def network(spark) -> text_cnn.TextCNN:
    texts, labels = generate_corpus(0, 300)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, labels[1]),
        (9_999, 1),
        (300, 1),
        (301, 0),
    ]
    docs_df = create_documents_df(spark, [*texts, None, ""]).withColumn(
        "label", lit("clashes")
    )
    return toxicity.fit(
        docs_df.union(docs_df),
        create_df(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels]),
    )


def test_classifies_unseen_texts(spark, network):
    texts, labels = generate_corpus(1, 300)

    scores = values(spark, texts, toxicity.score_toxicity("text", network))

    assert [int(score >= 0.5) for score in scores] == labels


def test_scores_edge_cases_and_detects_insult_at_end_of_long_text(spark, network):
    texts = [*EDGE_CASE_TEXTS, "tane rimo " * 100_000 + "«GROBNIK»!"]

    scores = values(spark, texts, toxicity.score_toxicity("text", network))

    assert all(0 < score < 0.5 for score in scores[:-1]) and scores[-1] > 0.5
    assert scores[0] == scores[1]
    assert (
        create_documents_df(spark, [])
        .select(toxicity.score_toxicity("text", network))
        .collect()
        == []
    )


def test_scores_are_independent_of_batching(network):
    texts = pa.array(generate_corpus(2, 400)[0])

    unbatched_scores = [
        network.probabilities(texts[i : i + 1])[0] for i in range(len(texts))
    ]

    assert network.probabilities(texts).tolist() == unbatched_scores


def test_save_and_load_preserves_scores(spark, network, tmp_path):
    texts = pa.array(generate_corpus(5, 20)[0])

    toxicity.save(spark, network, f"{tmp_path}/model")

    loaded_model = toxicity.load(spark, f"{tmp_path}/model")
    assert (
        loaded_model.probabilities(texts).tolist()
        == network.probabilities(texts).tolist()
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(3)
    labels = np.arange(600) % 2
    phrases = ["rude you", "you rude"]
    texts = [
        " ".join([*generate_words(rng, "ta ne", 5), phrases[n], "ta"]) for n in labels
    ]

    hyperparams = text_cnn.Hyperparameters(steps=800, embedding_rate=1.0)
    model = text_cnn.train(pa.array(texts[:400]), labels[:400], hyperparams)

    assert (
        (model.probabilities(pa.array(texts[400:])) >= 0.5) == labels[400:]
    ).mean() > 0.95


def test_gradients_match_finite_differences(network):
    embeddings = np.random.default_rng(0).normal(0, 0.1, network.embeddings.shape)
    embeddings[-1] = 0
    filters = [weights.astype(float) for weights in network.filters]
    model = replace(network, embeddings=embeddings, filters=filters)
    words, offsets = model.embedding_rows(
        text_cnn.word_hashes(pa.array(generate_corpus(4, 4)[0]))
    )
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        pooled = np.maximum.reduceat(
            model.convolve(model.embed(words)), offsets[:-1], axis=1
        )
        return -np.log(np.abs(1 - labels - model.decide(pooled.T)[1])).mean()

    grads, word_grads = text_cnn.compute_gradients(model, words, offsets, labels)
    row = words[(np.abs(word_grads).sum(axis=1) * (words[:, 1] >= 0)).argmax(), 1]
    cases = [(weights, (1, 2), grad[1, 2]) for weights, grad in zip(filters, grads)]
    cases.append(
        (embeddings, (row, 0), word_grads[(words == row).any(axis=1), 0].sum())
    )
    for parameters, index, grad in cases:
        baseline_loss = compute_loss()
        parameters[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(grad, abs=1e-5)


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, None)]], ids=["none", "clean", "null"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    model = toxicity.fit(
        create_documents_df(spark, ["some text"]),
        create_df(spark, LABELS_SCHEMA, labels),
    )

    assert 0 < model.probabilities(pa.array(["some text", ""])).max() < 0.5


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "mild": (0.1, 0.3),
        "harsh": (0.7, 0.9),
        "usual": (0.2, 0.8),
        None: (0.1, 0.3),
    }
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in [0, 1] * 10
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.3, 1)]
    schema = "doc_id long, lang string, score double, toxic int"
    scored_df = create_df(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )

    thresholds_df = toxicity.calibrate_thresholds(scored_df, scored_df)
    flagged_df = toxicity.flag_toxic(
        scored_df.withColumn("threshold", lit("clashes")), thresholds_df
    )

    assert collect_sorted_tuples(thresholds_df) == [
        ("harsh", 0.705),
        ("mild", 0.3),
        ("usual", 0.5),
    ]
    misclassified_df = (
        flagged_df.filter("flagged != (toxic = 1)")
        .select("lang", "threshold")
        .distinct()
    )
    assert collect_sorted_tuples(misclassified_df) == [(None, 0.5), ("rare", 0.5)]


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(f"common {n:04}", "common") for n in range(2_000)] + [
        ("copied", "common")
    ] * 500
    rows += [(f"rare {n}", "rare") for n in range(10)] + [
        ("x" * 5_000, "huge"),
        (None, "void"),
    ]
    docs_df = create_df(spark, "text string, label string", rows)

    sample_df = sample_balanced_by_label(
        docs_df, docs_df.select(*text_summary(), "label"), SampleLimits(100, 600)
    )

    texts = [row.text for row in sample_df.collect()]
    assert len(texts) == len(set(texts)) and 580 < sum(map(len, texts)) <= 600
    assert sum(text.startswith("rare") for text in texts) == 10


def test_query_has_high_per_class_recall_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(sample_dir, "labels")}

    rows = queries.toxicity_scores(spark, sample_dir).collect()

    assert len(rows) == len(table(sample_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        assert (
            np.mean(
                [r.predicted == label for r in held_out if labels[r.doc_id] == label]
            )
            > 0.8
        )
