"""Best-fit packing of documents into training sequences, splitting only those that are too long.

Pieces are hash-partitioned into groups of bounded size, and each group is packed independently by
best fit and local search. This costs at most one partly filled sequence per group, out of thousands.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hoplake.llm import arrays
from hoplake.llm.bin_search import best_fit_decreasing, improve_by_exchange
from hoplake.llm.tasks import ship_library_to_workers, map_texts, broadcast_model
from hoplake.llm.tokenizer import Tokenizer
from hoplake.operators.hot_keys import find_hot_keys
from hoplake.sources.scratch import materialize_and_count

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 8_192

_TOKEN_ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. The output columns are ``doc_id``, ``piece``
    (0-based), ``start``, ``length`` and ``ids``, which holds unsigned little-endian 32-bit integers.
    A null or empty text yields one piece containing only ``eos_id``. Every row yields its own
    pieces, even if it is a duplicate or has a null id; other columns are ignored.
    """
    broadcast_tokenizer = broadcast_model(tokenizer)

    def tokenize_and_split(texts: pa.Array) -> pa.ListArray:
        token_ids = broadcast_tokenizer.value.encode(texts)
        offsets = arrays.list_offsets(token_ids)
        ids_with_eos = np.insert(
            token_ids.flatten().to_numpy().astype(_TOKEN_ID_DTYPE), offsets[1:], eos_id
        )
        lengths = np.diff(offsets) + 1
        piece_counts = -(-lengths // capacity)
        pieces_left = np.repeat(piece_counts, piece_counts) - arrays.positions_in_row(
            piece_counts
        )
        starts = np.maximum(
            np.repeat(lengths, piece_counts) - capacity * pieces_left, 0
        )
        bounds = np.append(
            np.repeat(arrays.lengths_to_offsets(lengths)[:-1], piece_counts) + starts,
            len(ids_with_eos),
        )
        columns = [
            pa.array(starts),
            arrays.to_binary_array(ids_with_eos, _TOKEN_ID_DTYPE.itemsize * bounds),
        ]
        pieces = pa.StructArray.from_arrays(columns, ["start", "ids"])
        return arrays.to_list_array(pieces, arrays.lengths_to_offsets(piece_counts))

    pieces = map_texts(
        "text", tokenize_and_split, "array<struct<start: long, ids: binary>>"
    )
    pieces_df = docs.select("doc_id", pieces.alias("pieces"))
    pieces_df = pieces_df.select("doc_id", posexplode("pieces").alias("piece", "cut"))
    length = (
        (octet_length("cut.ids") / _TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("length")
    )
    return pieces_df.select("doc_id", "piece", "cut.start", length, "cut.ids")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises an error. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others
    are passed through. Duplicate rows are placed separately, ties in length are broken by id, and
    an empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered_df = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("n")
    )
    rows_df, num_pieces = materialize_and_count(numbered_df)
    rows_df = rows_df.select("*", "row.doc_id", "row.piece")
    # Group by ids alone so that reruns are deterministic. Only hot keys need salting.
    hot_keys = find_hot_keys(
        rows_df, ["doc_id", "piece"], pieces_per_group, at_most=num_pieces
    )
    group_hash = xxhash64("doc_id", "piece", when(hot_keys.match(), col("n")))
    num_groups = max(1, -(-num_pieces // pieces_per_group))
    assigned_df = rows_df.select("row", pmod(group_hash, num_groups).alias("group"))

    def pack_group(group: pa.Table) -> pa.Table:
        rows = group["row"].combine_chunks()
        rows = rows.take(
            pc.sort_indices(rows, [("doc_id", "ascending"), ("piece", "ascending")])
        )
        lengths = rows.field("length").fill_null(0).to_pylist()
        if not 1 <= min(lengths) <= max(lengths) <= capacity:
            raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
        bins = improve_by_exchange(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        row_idx = np.concatenate(bins)
        bin_sizes = np.array([len(items) for items in bins])
        starts = arrays.lengths_to_offsets(np.take(lengths, row_idx))[:-1]
        offsets = starts - np.repeat(
            starts[arrays.lengths_to_offsets(bin_sizes)[:-1]], bin_sizes
        )
        sequence_ids = (
            np.repeat(np.arange(len(bins)), bin_sizes) * num_groups
            + group["group"][0].as_py()
        )
        return pa.table(
            {"row": rows.take(row_idx), "sequence_id": sequence_ids, "offset": offsets}
        )

    ship_library_to_workers()
    schema = (
        assigned_df.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = assigned_df.groupBy("group").applyInArrow(pack_group, schema)
    return packed_df.select("row.*", "sequence_id", "offset")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the packed pieces' ``ids`` per sequence, with their ``offsets`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.withColumns(
        {"ids": concatenated_ids, "offsets": col("pieces.offset")}
    ).drop("pieces")
