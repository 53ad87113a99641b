"""Pack documents into fixed-capacity training sequences with little padding and few splits.

Pieces of equal length are interchangeable, so bin packing runs on the length histogram of the whole
corpus, which has at most ``capacity`` entries. Each piece is then assigned a slot by its rank among
pieces of the same length. Partition boundaries do not reduce packing efficiency.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.batches import to_binary_array, concat_ranges
from tallyhouse.llm.bins import SlotRange, pack_histogram, assign_slots
from tallyhouse.llm.tokens import CachingEncoder, broadcast_tokenizer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals_by_block
from tallyhouse.sources.scratch import stored

MAX_SEQUENCE_LENGTH = 1024

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns one row per piece with its ``doc_id``, zero-based ``piece`` index, token ``start`` and
    ``length`` within the document, and ``token_ids`` as little-endian unsigned 32-bit integers. Only
    a document's first piece can be shorter than ``capacity``. Null or empty text yields just
    ``end_id``. All rows are processed, including duplicates and rows with a null ID. Other columns
    are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (ids, offsets) in CachingEncoder(
            tokenizer_broadcast, special_strings=True
        ).encode_batches(batches):
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            stops = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(stops, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "token_ids": to_binary_array(
                        ids, np.append(0, lengths.cumsum())
                    ).cast(pa.binary()),
                }
            )

    texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(split_batches, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces longer than a third of the capacity are paired greedily, and the rest are packed with
    best-fit decreasing. ``length`` must be between 1 and ``capacity``. Other columns are carried
    through, so drop unneeded ones first. They also act as tiebreakers, which makes the result
    independent of partitioning. Duplicate rows each get a slot, and empty input gives empty output.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    ranked = _rank_within_length(pieces, histogram, capacity)
    slots = pa.Table.from_pylist(
        [
            slot_range._asdict()
            for slot_range in assign_slots(pack_histogram(histogram, capacity))
        ],
        pa.schema(dict.fromkeys(SlotRange._fields, pa.int64())),
    )
    slot_ranges = sort_array(
        collect_list(struct("first_rank", "first_sequence", "each", "offset"))
    )
    plan = (
        pieces.sparkSession.createDataFrame(slots)
        .groupBy("length")
        .agg(slot_ranges.alias("runs"))
    )
    slot_range_expr = (
        "element_at(filter(runs, run -> run.first_rank <= rank), -1) AS run"
    )
    with_slot_range = lookup_join(ranked, plan, ["length"]).selectExpr(
        "piece", "length", "rank", slot_range_expr
    )
    return with_slot_range.selectExpr(
        "piece.*",
        "run.first_sequence + (rank - run.first_rank) div run.each AS sequence_id",
        "run.offset + (rank - run.first_rank) % run.each * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``token_ids`` and ``segments``."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "token_ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        expr(
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids"
        ),
        transform("parts", lambda part: part.dropFields("token_ids")).alias("segments"),
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    For n such pieces, tasks rank blocks of about sqrt(n) rows, and a single task computes running
    totals over the roughly sqrt(n) block sizes.
    """
    block_counts = (
        math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)
    )
    block_count_by_length = expr(f"array({', '.join(f'{n}L' for n in block_counts)})")
    piece_struct = struct(*map(quoted, pieces.columns)).alias("piece")
    rows = pieces.select(piece_struct, col("length").cast("long").alias("length"))
    salted = rows.withColumn("draw", xxhash64("piece"))
    salted = salted.withColumn(
        "block", pmod("draw", block_count_by_length[col("length")])
    )
    ranked = with_running_totals_by_block(
        salted, {"nth": lit(1)}, "block", ["draw"], ["length"]
    )
    return ranked.selectExpr("piece", "length", "nth - 1 AS rank")
