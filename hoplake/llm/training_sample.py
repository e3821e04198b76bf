"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, octet_length, xxhash64

from hoplake.operators.groups import first_per_group
from hoplake.operators.joins import join_lookup
from hoplake.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of distinct ``texts`` and total ``bytes`` in a sample."""

    texts: int
    bytes: int


def text_summary() -> list[Column]:
    """Return the hash and byte length of ``text``, used to pick a sample without shuffling text."""
    return [
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("text_bytes"),
    ]


def sample_balanced_by_label(
    docs: DataFrame, labelled: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample full texts from ``docs``, roughly class-balanced, with ``text_hash`` and ``label``.

    ``labelled`` has the ``text_summary`` columns and ``label`` of the rows eligible for training.
    Null labels and empty texts are skipped, and texts are deduplicated, keeping the most frequent
    label. Selection depends only on the texts, not on ids, row order or partitioning.
    """
    eligible = labelled.filter("label IS NOT NULL AND text_bytes > 0")
    votes = eligible.groupBy("text_hash", "text_bytes", "label").count()
    deduplicated = materialize(
        first_per_group(votes, ["text_hash"], [desc("count"), "label"])
    )
    label_sizes = deduplicated.groupBy("label").agg(count("*").alias("label_size"))
    sort_key = (col("text_hash") / 2.0**64 + 0.5) * col("label_size")
    candidates = join_lookup(deduplicated, label_sizes, ["label"]).orderBy(
        sort_key, "text_hash"
    )
    candidates = candidates.limit(limits.texts).toArrow()

    remaining_bytes, fits_budget = limits.bytes, []
    for size in candidates["text_bytes"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected = candidates.filter(pa.array(fits_budget, pa.bool_())).select(
        ["text_hash", "label"]
    )
    selected = broadcast(docs.sparkSession.createDataFrame(selected))
    sample = docs.select("text", *text_summary()).join(selected, "text_hash")
    return sample.select("text_hash", "label", "text").distinct()
