"""Predefined corpus queries. Each takes a SparkSession and the directory containing the tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). Where an operator returns texts or token ids, its query reports
their digests, so that two runs can be compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from hoplake.llm import bpe, jaccard_join, language, neighbours, packing, pii, toxicity
from hoplake.llm.corpus import fold_index, read_repartitioned, read_table
from hoplake.llm.line_dedup import drop_common_lines
from hoplake.llm.tokenizer import Tokenizer, tokenizer_file
from hoplake.sources.scratch import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents, and report line counts and text digests."""
    deduplicated_df = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text_digest = _sha256(coalesce("text", lit(""))).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", text_digest)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind, and list all spans, obfuscated or not."""
    docs = read_repartitioned(spark, data_dir, "documents")
    spans_df = docs.select("doc_id", pii.detect_pii("text").alias("found"))
    spans_df = spans_df.withColumn(
        "plain", F.filter("found", lambda span: ~span["disguised"])
    )

    def count_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        _sha256(format_spans("plain")).alias("base_sha256"),
        format_spans("found").alias("spans"),
        (size("found") - size("plain")).cast("long").alias("n_disguised"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    docs = read_repartitioned(spark, data_dir, "documents")
    encoded_df = docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(bpe.decode("ids", vocabulary)).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels, then score and flag every document.

    ``predicted`` uses the default threshold, and ``flagged`` the calibrated per-language threshold.
    """
    is_held_out = fold_index(5) == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.fit(read_table(spark, data_dir, "documents"), train_labels)
    score = toxicity.score_toxicity("text", model).alias("score")
    scored_df = materialize(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "lang", score)
    )
    flagged_df = toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, train_labels)
    )
    prediction = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        prediction,
        "threshold",
        "flagged",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_size: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.cluster_near_duplicates(docs, shingle_size, threshold)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict each document's language."""
    is_held_out = fold_index(4) == 2
    model = language.fit(read_table(spark, data_dir, "documents").filter(~is_held_out))
    docs = read_repartitioned(spark, data_dir, "documents")
    predictions_df = docs.select(
        "doc_id", language.identify("text", model).alias("found")
    )
    prediction = col("found.language").alias("lang_pred")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction, "found.score"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and report each piece's sequence and offset."""
    return packing_plan(read_repartitioned(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Return the packed pieces of ``docs``, with a checksum in place of their token ids."""
    tokenizer = Tokenizer.from_json(tokenizer_file(TOKENIZER_FILE, tokenizer_dir))
    pieces = packing.split_into_pieces(docs, tokenizer, eos_id)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
