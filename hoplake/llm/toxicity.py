"""Toxicity scoring with a convolutional classifier and per-language threshold calibration.

Scores depend only on the text. The language only determines the threshold for flagging it.
"""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from hoplake.functions.columns import ColumnOrName
from hoplake.llm.model_files import load_arrays, save_arrays
from hoplake.llm.tasks import map_texts, sanitize_text, broadcast_model
from hoplake.llm.text_cnn import Hyperparameters, TextCNN, train
from hoplake.llm.training_sample import (
    SampleLimits,
    sample_balanced_by_label,
    text_summary,
)
from hoplake.operators.joins import join_lookup

SAMPLE_LIMITS = SampleLimits(texts=8_000, bytes=24 * 2**20)

DEFAULT_THRESHOLD = 0.5

_SCORE_STEPS = 200


def fit(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SAMPLE_LIMITS,
    hparams: Hyperparameters = Hyperparameters(),
) -> TextCNN:
    """Train on a sample of labelled documents, capped by ``limits`` and class-balanced if possible.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels are ignored, and a document is toxic if any
    of its label rows is. If there are no toxic examples, all scores are below 0.5.
    """
    labelled = docs.select("doc_id", *text_summary()).join(
        _aggregate_labels(labels), "doc_id"
    )
    sample = sample_balanced_by_label(docs, labelled, limits).withColumn(
        "text", sanitize_text("text")
    )
    sample = sample.toArrow().sort_by("text_hash")
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), hparams)


def save(spark: SparkSession, model: TextCNN, path: str) -> None:
    """Save a trained model to a new directory."""
    state = vars(model) | {f"lag_{lag}": taps for lag, taps in enumerate(model.filters)}
    save_arrays(spark, path, state | {"filters": len(model.filters)})


def load(spark: SparkSession, path: str) -> TextCNN:
    state = load_arrays(spark, path)
    filters = [state.pop(f"lag_{lag}") for lag in range(state["filters"])]
    return TextCNN(**state | {"hashes": pd.Index(state["hashes"]), "filters": filters})


def score_toxicity(text: ColumnOrName, model: TextCNN) -> Column:
    """Return the probability, from 0 to 1, that each text is toxic.

    Null is scored as an empty string. Long texts are not truncated and are scored by their most
    toxic passage. Rows are scored independently, so duplicate rows, extra columns and empty
    DataFrames need no special handling.
    """
    model_broadcast = broadcast_model(model)
    return map_texts(
        text,
        lambda texts: pa.array(model_broadcast.value.probabilities(texts)),
        "double",
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximizes F1 over its labelled rows in ``scored``.

    ``scored`` has ``doc_id``, ``lang`` and ``score``. Ties go to the threshold closest to
    ``DEFAULT_THRESHOLD``. Languages with fewer than ``min_examples`` rows in either class are
    omitted.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        _aggregate_labels(labels), "doc_id"
    )
    score_bin = least(floor(col("score") * _SCORE_STEPS), lit(_SCORE_STEPS - 1))
    histogram = (
        labelled.where("lang IS NOT NULL")
        .groupBy("lang", score_bin.alias("step"), "label")
        .count()
    )
    exploded = histogram.withColumn("step", explode(sequence(lit(0), "step")))
    threshold_counts = exploded.groupBy("lang", "step").agg(
        F.sum("count").alias("flagged"),
        F.sum(col("count") * col("label")).alias("caught"),
    )
    lang_window = Window.partitionBy("lang")
    num_toxic = F.max("caught").over(lang_window)
    num_rows = F.max("flagged").over(lang_window)
    metrics = threshold_counts.select(
        "lang",
        (col("step") / _SCORE_STEPS).alias("threshold"),
        (2 * col("caught") / (col("flagged") + num_toxic)).alias("f1"),
        least(num_toxic, num_rows - num_toxic).alias("examples"),
    )
    ranking_key = struct(
        "f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return (
        metrics.where(col("examples") >= min_examples)
        .groupBy("lang")
        .agg(max_by("threshold", ranking_key).alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Set ``threshold`` and ``flagged``. A null or unknown ``lang`` uses ``DEFAULT_THRESHOLD``."""
    joined = join_lookup(scored.drop("threshold"), thresholds, ["lang"], "left")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    label = F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    return labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(label)
