"""Line-level deduplication of boilerplate such as menus, notices and signatures.

Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z
lowercased. A key of at least ``min_length`` code points that occurs in at least ``min_documents``
documents is retained in only one of them, which keeps all its occurrences.

Both operators return the input columns with the deduplicated ``text``, and set ``n_lines`` and
``n_dropped``. Null text counts as one empty line and stays null. Rows that share an id count as one
document, but each produces an output row. The same holds for null ids, which are treated as the
smallest id. Runtime is linear in text length, and empty input gives an empty result.
"""

from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from hoplake.llm.corpus import (
    LARGEST_ID,
    SMALLEST_ID,
    WHITE_SPACE,
    row_key,
    materialize_parquet,
)
from hoplake.llm.line_runs import HASH_COLUMNS, LineRuns
from hoplake.operators.joins import join_lookup
from hoplake.sources.scratch import new_path

MIN_LENGTH, MIN_DOCUMENTS = 40, 5


def drop_common_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate a full corpus, keeping each common line in the largest ``doc_id`` containing it.

    Documents are added to a new ``LineRuns`` in ``batches`` by descending id, so the first batch
    with a line contains the document that retains it. More batches give smaller shuffles without
    changing the result.
    """
    runs = LineRuns(docs.sparkSession, new_path(docs.sparkSession, "line-runs"))
    lines = _hash_lines(docs, min_length)
    first_seen = [
        runs.add(batch_id, lines.filter(col("id").between(lower + 1, upper)))
        for batch_id, (upper, lower) in enumerate(
            pairwise(_descending_batch_bounds(lines, batches))
        )
    ]
    common_lines = runs.common(len(first_seen) - 1, min_documents)
    return _remove_duplicate_lines(
        docs, lines, common_lines, reduce(DataFrame.unionByName, first_seen)
    )


def drop_common_lines_of_batch(
    docs: DataFrame,
    runs: LineRuns,
    batch_id: int,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Deduplicate a batch of new documents against itself and all earlier batches of ``runs``.

    Earlier texts are neither read nor modified. A line that is now common is kept in the batch's
    largest ``doc_id`` containing it if first seen in this batch, and otherwise dropped from the batch.
    """
    lines = _hash_lines(docs, min_length)
    first_seen = runs.add(batch_id, lines)
    return _remove_duplicate_lines(
        docs, lines, runs.common_in_batch(batch_id, min_documents), first_seen
    )


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the row key, index (``place``) and 128-bit hash of each line meeting ``min_length``."""
    keyed_docs = docs.select(row_key(SMALLEST_ID).alias("row"), "text").select(
        "row.*", "text"
    )
    lines = keyed_docs.select(
        "id", "text_hash", posexplode(_split_lines("text")).alias("place", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    keyed_lines = lines.filter(substring(trimmed, min_length, 1) != "").withColumn(
        "key", translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    hash_cols = [xxhash64(lit(name), "key").alias(name) for name in HASH_COLUMNS]
    return materialize_parquet(
        keyed_lines.select("id", "text_hash", "place", *hash_cols), "line-hashes"
    )


def _descending_batch_bounds(lines: DataFrame, batches: int) -> list[int]:
    """Return descending id bounds for roughly equal batches of lines. Lower bounds are exclusive."""
    quantiles = lines.approxQuantile("id", [i / batches for i in range(batches)], 0.01)
    bounds = {int(quantile) for quantile in quantiles[1:] if quantile < LARGEST_ID}
    return [LARGEST_ID, *sorted(bounds, reverse=True), SMALLEST_ID - 1]


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, common_lines: DataFrame, first_seen: DataFrame
) -> DataFrame:
    line_owners = common_lines.join(first_seen, HASH_COLUMNS, "left")
    duplicates = join_lookup(lines, line_owners, HASH_COLUMNS).filter(
        "id IS DISTINCT FROM keeper"
    )
    drops_by_doc = duplicates.groupBy("id", "text_hash").agg(
        collect_set("place").alias("dropped")
    )

    df = docs.select(row_key(SMALLEST_ID).alias("row"), struct("*").alias("doc"))
    df = join_lookup(
        df.select("row.*", "doc"), drops_by_doc, ["id", "text_hash"], "left"
    )
    df = df.select("doc", "dropped", _split_lines("doc.text").alias("lines"))
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(transform(keep_indices, lambda i: col("lines")[i]), "\n")
    updated_doc = (
        col("doc")
        .withField(
            "text", when(isnull("dropped"), col("doc.text")).otherwise(deduped_text)
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("long"))
    )
    return df.select(updated_doc.alias("doc")).select("doc.*")
