"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
``spark.checkpoint.dir`` directory, so executor loss never forces a completed stage to be rerun.

Every stage handles null, empty and very long texts, null and duplicate ids, and empty tables, as
documented on the stage and its operator. Columns outside the ``documents`` schema are dropped.

``spark-submit corpus_pipeline.py DATA OUTPUT`` writes the cleaned documents and their sequences.
"""

import tempfile
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from hoplake.llm import jaccard_join, language, line_dedup, packing, pii
from hoplake.llm.corpus import DOCUMENT_COLUMNS, read_table, materialize_parquet
from hoplake.llm.queries import TOKENIZER_FILE, packing_plan
from hoplake.llm.tokenizer import Tokenizer, tokenizer_file
from hoplake.session import start_session
from hoplake.sources.folders import Folder
from hoplake.sources.scratch import allow_local_scratch

# Fallback used only by local sessions with no shared checkpoint directory configured.
allow_local_scratch(tempfile.gettempdir())

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose top predicted language is more probable than all others combined.

    The model is trained on the documents' nullable ``lang`` column. Texts that are null or contain
    no letters are dropped. Rows are scored independently and are not modified.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language_score(
        docs, language.fit(docs), MIN_LANGUAGE_SCORE
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last one.

    Rows are retained even if all their lines are removed. Null text stays null.
    """
    return _recompute_char_counts(
        line_dedup.drop_common_lines(docs.select(*DOCUMENT_COLUMNS))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Texts without words never match and are retained. Exact duplicate rows are kept once.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace plain and obfuscated PII with placeholders. Null text stays null."""
    text = when(col("text").isNotNull(), pii.redact_pii("text"))
    return _recompute_char_counts(
        docs.select(*DOCUMENT_COLUMNS).withColumn("text", text)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Null text contributes only the end token."""
    return packing_plan(docs)


PIPELINE_STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_languages),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``PIPELINE_STAGES`` to ``documents`` in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs


def export_training_data(
    spark: SparkSession, data_dir: str, output: str, tokenizer: Tokenizer, eos_id: int
) -> dict[str, int]:
    """Clean the documents and write the training data to ``output``, a new or empty directory.

    Writes the cleaned ``documents``, the token ``sequences``, and the ``pieces`` that map documents
    to sequences. Returns row counts for the input, each cleaning stage and ``sequences``.
    """
    if Folder(spark, output).names():
        raise FileExistsError(f"{output} is not empty")
    docs = read_table(spark, data_dir, "documents")
    counts = {"input": docs.count()}
    for name, stage in PIPELINE_STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, data_dir), name)
        counts[name] = docs.count()
    pieces = materialize_parquet(
        packing.pack_pieces(packing.split_into_pieces(docs, tokenizer, eos_id)),
        "pieces",
    )

    docs.write.parquet(f"{output}/documents.parquet")
    pieces.drop("ids").write.parquet(f"{output}/pieces.parquet")
    packing.build_sequences(pieces).write.parquet(f"{output}/sequences.parquet")
    return counts | {"sequences": read_table(spark, output, "sequences").count()}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the results")
    parser.add_argument(
        "--tokenizer", help=f"by default {TOKENIZER_FILE} in TOKENIZER_DIR"
    )
    parser.add_argument(
        "--end-token", default="<|endoftext|>", help="follows every document"
    )
    options = parser.parse_args(argv)
    tokenizer = Tokenizer.from_json(options.tokenizer or tokenizer_file(TOKENIZER_FILE))
    if (eos_id := tokenizer.added.get(options.end_token)) is None:
        parser.error(f"--end-token must be one of {sorted(tokenizer.added)}")
    counts = export_training_data(
        start_session(), options.data, options.output, tokenizer, eos_id
    )
    for name, row_count in counts.items():
        print(f"{name:14}{row_count:>15,}")


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
