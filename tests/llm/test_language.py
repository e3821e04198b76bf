"""Test language identification on synthetic languages and against an exact kernel computation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hoplake.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    values,
)
from tests.support import create_df, table

SYLLABLES = {"aa": "ta ne ri mo su", "bb": "at en ir om us", "cc": "ко ла ми ну ре"}
LABELLED_SCHEMA = "text string, lang string"


def generate_corpus(seed: int, counts: dict[str, int]) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (" ".join(generate_words(rng, SYLLABLES[lang], rng.randint(5, 40))), lang)
        for lang, count in counts.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = generate_corpus(0, {"aa": 400, "bb": 60, "cc": 3}) + [
        (None, "aa"),
        ("", "dd"),
        ("tane", None),
    ]
    docs_df = create_df(spark, LABELLED_SCHEMA, rows * 2).withColumn(
        "label", lit("clashes")
    )
    return language.fit(docs_df, landmarks=30)


def test_identifies_unseen_texts_despite_class_imbalance(spark, model):
    texts, languages = zip(
        *generate_corpus(1, dict.fromkeys(SYLLABLES, 50)), strict=True
    )

    predictions = values(
        spark, [text.upper() for text in texts], language.identify("text", model)
    )

    assert tuple(row["language"] for row in predictions) == languages
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    def compute_kernel(left: list[tuple], right: list[tuple]) -> np.ndarray:
        left_ngrams, right_ngrams = (
            [extract_ngrams(text) for text, _ in side] for side in (left, right)
        )
        return np.array(
            [
                [len(x & y) / (len(x) * len(y)) ** 0.5 for y in right_ngrams]
                for x in left_ngrams
            ]
        )

    train_rows = generate_corpus(2, dict.fromkeys(SYLLABLES, 5))
    test_rows = generate_corpus(3, dict.fromkeys(SYLLABLES, 3))
    targets = np.array([[lang == name for name in SYLLABLES] for _, lang in train_rows])
    expected = compute_kernel(test_rows, train_rows) @ np.linalg.solve(
        compute_kernel(train_rows, train_rows) + np.eye(15) / 2, targets
    )

    featurizer = language.NgramFeaturizer(longest=3, bits=20)
    fitted_model = language.fit(
        create_df(spark, LABELLED_SCHEMA, train_rows), ridge=0.5, spectrum=featurizer
    )

    assert fitted_model.outputs(
        pa.array([text for text, _ in test_rows])
    ) == pytest.approx(expected, abs=2e-3)


def test_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 " * 200_000 + "кола мину рекола лами"]

    predictions = values(spark, texts, language.identify("text", model))

    for text, row in zip(texts, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["language"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert row == {"language": "und", "score": 0}
    assert predictions[-1]["language"] == "cc" and predictions[-2] == predictions[-3]
    assert (
        create_documents_df(spark, [])
        .select(language.identify("text", model))
        .collect()
        == []
    )


def test_identifies_long_texts_with_large_character_sets(spark):
    rng = random.Random(0)
    scripts = {"hangul": 0xAC00, "hanzi": 0x4E00, "yi": 0xA000}

    def generate_text(script: str, length: int) -> str:
        return "".join(
            chr(scripts[script] + rng.randrange(1_000)) for _ in range(length)
        )

    train_rows = [
        (generate_text(script, length), script)
        for script in scripts
        for length in [900, 60_000] * 4
    ]
    long_texts = [generate_text(script, 200_000) for script in scripts]
    long_texts.append(generate_text("hanzi", 20_000) + generate_text("yi", 200_000))

    predictions = (
        language.fit(create_df(spark, LABELLED_SCHEMA, train_rows))
        .identify(pa.array(long_texts))
        .to_pylist()
    )

    assert [row["language"] for row in predictions] == [*scripts, "yi"]
    assert all(row["score"] > 0.9 for row in predictions)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    texts = pa.array(
        [text for text, _ in generate_corpus(4, dict.fromkeys(SYLLABLES, 3))]
    )

    language.save(spark, model, f"{tmp_path}/model")

    assert language.load(spark, f"{tmp_path}/model").identify(texts) == model.identify(
        texts
    )


def test_filter_drops_low_confidence_and_non_alphabetic_texts(spark, model):
    docs_df = create_documents_df(
        spark, ["tane rimo suta neri mosu", "漢字 漢字漢 字", "123", None]
    )

    assert [
        row.doc_id
        for row in language.filter_by_language_score(docs_df, model, 0.6).collect()
    ] == [0]


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    docs_df = create_df(
        spark, LABELLED_SCHEMA, [("tane", None), ("1", None), (None, None)]
    )

    empty_model = language.fit(docs_df)

    assert empty_model.identify(pa.array(["tane"])).to_pylist() == [
        {"language": "und", "score": 0}
    ]
    assert [
        row.text
        for row in language.filter_by_language_score(
            docs_df, empty_model, 0.5
        ).collect()
    ] == ["tane"]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}

    rows = queries.language_predictions(spark, sample_dir).collect()

    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
