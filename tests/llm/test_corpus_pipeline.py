"""Test the pipeline stages on a synthetic corpus with injected defects, and check import boundaries."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import lit

import corpus_pipeline
import hoplake
from hoplake.llm.corpus import DOCUMENT_COLUMNS, read_table, materialize_parquet
from hoplake.llm.queries import TOKENIZER_FILE
from hoplake.llm.tokenizer import Tokenizer, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BOILERPLATE_TEXT = "tane rimo suka tane rimo suka tane rimo suka tane rimo"


def prose(seed: int) -> str:
    syllables = ["ta ne ri mo su ka", "ol ub ig ed af yx"][seed % 2]
    return " ".join(generate_words(random.Random(seed), syllables, 120))


def test_each_stage_removes_only_its_injected_defect(spark):
    texts = {n: prose(n) for n in range(30)}
    corpus = texts | {n: f"{texts[n]}\n{BOILERPLATE_TEXT}" for n in (0, 2, 4, 6, 8)}
    corpus |= {
        40: "1234 ... 5678",
        42: f"{texts[10]} mosu",
        44: f"{prose(44)} ann[at]example.org",
    }
    rows = [
        (n, text, ["aa", "bb"][n % 2], "web", len(text)) for n, text in corpus.items()
    ]
    expected_changes = [
        {40: None},
        {n: texts[n] for n in (0, 2, 4, 6)},
        {42: None},
        {44: f"{prose(44)} [EMAIL]"},
    ]

    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    for (name, stage), change in zip(corpus_pipeline.PIPELINE_STAGES, expected_changes):
        docs_df = materialize_parquet(stage(spark, docs_df, "unused"), name)
        corpus = {n: text for n, text in (corpus | change).items() if text}
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
            n: (text, len(text)) for n, text in corpus.items()
        }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "unused")
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(corpus)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 10),
        ("line_dedup", 16),
        ("jaccard_join", 14),
        ("pii", 16),
        ("packing", 16),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, name, rows_left
):
    rows = [(n, text, "aa", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None,) * 5,
        (None, "no id", None, "web", 5),
        *[(20, "again", "aa", "web", 5)] * 2,
    ]
    colliding_columns = [
        "id",
        "row",
        "doc",
        "node",
        "label",
        "score",
        "lines",
        "length",
        "offset",
        "piece",
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(colliding_columns, lit("clashes"))
    )

    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs_df, "unused")

    if name == "packing":
        assert result_df.filter("piece = 0").count() == rows_left
    else:
        output_rows = result_df.collect()
        assert (
            result_df.columns == list(DOCUMENT_COLUMNS)
            and len(output_rows) == rows_left
        )
        assert {row[:4] for row in output_rows} <= {row[:4] for row in rows}


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_exported_sequences_match_tokenized_clean_documents(spark, tmp_path):
    clean_texts = {
        0: prose(0),
        2: " ".join(map(prose, range(10, 40, 2))),
        4: f"{prose(4)} [EMAIL]",
    }
    raw_texts = clean_texts | {4: f"{prose(4)} ann@example.org", 6: clean_texts[0]}
    rows = [(n, text, "aa", "web", len(text)) for n, text in raw_texts.items()]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenizer_path = tokenizer_file(TOKENIZER_FILE)
    output_dir = str(tmp_path / "output")
    eos_token_id = 50_256
    export_args = (
        spark,
        str(tmp_path),
        output_dir,
        Tokenizer.from_json(tokenizer_path),
        eos_token_id,
    )

    counts = corpus_pipeline.export_training_data(*export_args)

    docs, pieces, sequences = (
        read_table(spark, output_dir, name).collect()
        for name in ("documents", "pieces", "sequences")
    )
    assert list(counts.values()) == [4, 4, 4, 3, 3, len(sequences)]
    assert {row.doc_id: row.text for row in docs} == clean_texts
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    tokens_by_doc = {n: [] for n in clean_texts}
    for piece in sorted(pieces):
        tokens_by_doc[piece.doc_id] += tokens_by_sequence[piece.sequence_id][
            piece.offset :
        ][: piece.length]
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    assert tokens_by_doc == {
        n: [*reference_tokenizer.encode(text).ids, eos_token_id]
        for n, text in clean_texts.items()
    }
    with pytest.raises(FileExistsError):
        corpus_pipeline.export_training_data(*export_args)


def test_other_modules_do_not_import_llm_package():
    package_dir = Path(hoplake.__file__).parent
    non_llm_files = [
        path
        for path in package_dir.rglob("*.py")
        if package_dir / "llm" not in path.parents
    ]

    assert not [
        path for path in non_llm_files if re.search(r"\bllm\b", path.read_text())
    ]
