"""Write and scan flat token files, where documents are delimited only by a separator token."""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, try_element_at
from tokenizers import Tokenizer

from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.tokens import CachingEncoder, broadcast_tokenizer
from tallyhouse.sources.files import HadoopFolder, resolve_task_folder
from tallyhouse.sources.scratch import stored

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 8

BLOCK_SCAN_SCHEMA = (
    "file string, first long, stop long, is_last boolean, separators array<int>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    separator_id: int,
    dtype: str = "<u2",
) -> DataFrame:
    """Tokenize each ``text``, append ``separator_id`` and write one ``.bin`` file per partition.

    Returns an index of ``doc_id``, ``file`` and ``position``. Null text is treated as empty, and
    special-token strings are encoded as plain text. Every row is written, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces no files. Fails if the
    folder already contains token files, or if an encoded text contains the separator id.
    """
    spark = docs.sparkSession
    if max(separator_id, tokenizer.get_vocab_size() - 1) > np.iinfo(dtype).max:
        raise ValueError(f"The ids do not fit into {dtype}.")
    if HadoopFolder(spark, folder).holds("*.bin"):
        raise FileExistsError(f"{folder} already holds token files.")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    target = resolve_task_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_slices = CachingEncoder(tokenizer_broadcast).encode_batches(batches)
        if (first_slice := next(encoded_slices, None)) is None:
            return
        file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        docs_written = 0
        with target.create(file_name) as file:
            for batch, (ids, offsets) in chain([first_slice], encoded_slices):
                if (ids == separator_id).any():
                    raise ValueError(
                        f"Id {separator_id} occurs in a text and cannot separate texts."
                    )
                file.write(np.insert(ids, offsets[1:], separator_id).astype(dtype))
                positions = docs_written + np.arange(len(batch))
                columns = [batch["doc_id"], pa.repeat(file_name, len(batch)), positions]
                yield pa.record_batch(columns, ["doc_id", "file", "position"])
                docs_written += len(batch)

    texts = docs.selectExpr("BIGINT(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return stored(
        texts.mapInArrow(write_partition, "doc_id long, file string, position long")
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator_id: int,
    dtype: str = "<u2",
    *,
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in a folder's token files. Files can be any size and need no index.

    Returns each document's ``file``, zero-based ``position``, ``start`` token offset, ``n_tokens``
    (excluding the separator) and whether it is ``terminated`` by a separator. Tokens after a file's
    last separator form an unterminated document, and consecutive separators delimit an empty one.
    Trailing bytes too short for a token id are ignored. Empty files and folders produce no rows.
    """
    blocks = stored(
        _scan_blocks(
            spark, folder, separator_id, np.dtype(dtype), pattern, block_tokens
        )
    )

    # Prefix scan: count the documents completed before each block and find the current one's start.
    docs_ended = size("separators").cast("long")
    next_doc_start = col("first") + try_element_at("separators", lit(-1)) + 1
    summaries = blocks.select(
        "file", "first", docs_ended.alias("ended"), next_doc_start.alias("resumes")
    )
    prefix_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_state = summaries.select(
        "file",
        "first",
        coalesce(F.sum("ended").over(prefix_window), lit(0)).alias("earlier"),
        coalesce(F.max("resumes").over(prefix_window), lit(0)).alias("open_since"),
    )
    spans = blocks.join(
        prefix_state.hint("shuffle_hash"), ["file", "first"]
    ).selectExpr(
        "file",
        "is_last",
        "stop",
        "earlier",
        """posexplode(zip_with(
            array_prepend(transform(separators, at -> first + at + 1), open_since),
            transform(separators, at -> first + at),
            (start, separator) -> named_struct('start', start, 'separator', separator)
        )) AS (nth, stretch)""",
    )
    is_unterminated = "is_last AND stretch.start < stop"
    return spans.filter(
        f"stretch.separator IS NOT NULL OR {is_unterminated}"
    ).selectExpr(
        "file",
        "earlier + nth AS position",
        "stretch.start",
        "coalesce(stretch.separator, stop) - stretch.start AS n_tokens",
        "stretch.separator IS NOT NULL AS terminated",
    )


def _scan_blocks(
    spark: SparkSession,
    folder: str,
    separator_id: int,
    dtype: np.dtype,
    pattern: str,
    block_tokens: int,
) -> DataFrame:
    """Scan each block independently and return its block-relative offsets in ``separators``."""
    source = resolve_task_folder(spark, folder)
    # The binaryFile source only lists files when ``content`` is not selected.
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    files = listing.selectExpr(
        "substring_index(path, '/', -1) AS file", f"length div {dtype.itemsize} AS size"
    ).filter("size > 0")
    block_starts = f"explode(sequence(0L, size - 1, {block_tokens}L)) AS first"
    blocks = files.selectExpr("*", block_starts).selectExpr(
        "file",
        "first",
        f"least(first + {block_tokens}, size) AS stop",
        "stop = size AS is_last",
    )

    def find_separators(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                start = block["first"] * dtype.itemsize
                stop = block["stop"] * dtype.itemsize
                with source.open(block["file"]) as file:
                    ids = np.frombuffer(file.read_at(stop - start, start), dtype)
                offsets = np.flatnonzero(ids == separator_id).astype(np.int32)
                separators = to_list_array(offsets, np.array([0, len(offsets)]))
                yield batch.slice(row_idx, 1).append_column("separators", separators)

    num_partitions = max(1, math.ceil(blocks.count() / BLOCKS_PER_TASK))
    return blocks.repartition(num_partitions).mapInArrow(
        find_separators, BLOCK_SCAN_SCHEMA
    )
