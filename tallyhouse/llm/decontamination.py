"""Detect benchmark contamination in training documents by word n-gram overlap.

Executors compile the benchmark into size-bounded search tables and write them to shared storage.
Documents are never shuffled: each task scans its texts against one table at a time.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_by_text_size,
)
from tallyhouse.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from tallyhouse.llm.wu_manber import WuManberMatcher
from tallyhouse.sources.files import resolve_task_folder
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.task_files import TaskFolder

WINDOW_WORDS = 10

# Bytes of benchmark text per search table. A table uses about 20x this much memory.
TABLE_TEXT_BYTES = 4 << 20

CONTAMINATION_SCHEMA = "n_words long, n_hit long, spans array<struct<start long, stop long>>, items array<string>"


class WindowIndex(NamedTuple):
    """Inverted index of equal-length windows: ``i`` maps to ``items[offsets[i]:offsets[i + 1]]``."""

    matcher: WuManberMatcher
    items: np.ndarray
    offsets: np.ndarray


class SearchTable:
    """Window indexes for one shard of the benchmark, with word ids starting at 1."""

    def __init__(self, items: pa.Table, window_words: int):
        self.names = items["item_id"].to_pylist()
        self.vocabulary, codes, item_offsets = split_words(
            items["text"].combine_chunks(), ALPHANUMERIC
        )
        word_ids = (codes + 1).astype(np.uint32)
        word_counts = np.diff(item_offsets)
        window_lengths = np.minimum(word_counts, window_words)
        # The shortest pattern limits the Wu-Manber shift, so build one matcher per length.
        self.windows = []
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            (item_rows,) = np.nonzero(window_lengths == length)
            starts = concat_ranges(
                item_offsets[item_rows], word_counts[item_rows] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = np.unique(
                pattern_ids.ravel() * len(word_counts) + owners(item_offsets, starts)
            )
            offsets = lengths_to_offsets(np.bincount(postings // len(word_counts)))
            self.windows.append(
                WindowIndex(
                    WuManberMatcher(patterns), postings % len(word_counts), offsets
                )
            )


class MatchAccumulator:
    """Accumulates matches across search tables for a slice of documents."""

    def __init__(self, words: TokenizedTexts):
        self.words = words
        self.hit = np.zeros(len(words.codes), bool)
        self.items = defaultdict(set)

    def search(self, table: SearchTable) -> None:
        vocabulary, codes, doc_offsets = self.words
        table_codes = (
            pc.index_in(vocabulary, value_set=table.vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = (table_codes + 1).astype(np.uint32)[codes]
        for matcher, items, offsets in table.windows:
            for starts, pattern_ids in matcher.search(word_ids):
                doc_rows = owners(doc_offsets, starts)
                within_doc = starts + matcher.length <= doc_offsets[doc_rows + 1]
                for i in range(matcher.length):
                    self.hit[starts[within_doc] + i] = True
                matches = set(
                    zip(doc_rows[within_doc].tolist(), pattern_ids[within_doc].tolist())
                )
                for doc_row, pattern_id in matches:
                    matched_items = items[
                        offsets[pattern_id] : offsets[pattern_id + 1]
                    ].tolist()
                    self.items[doc_row].update(
                        table.names[item] for item in matched_items
                    )

    def as_column(self) -> pa.StructArray:
        doc_offsets = self.words.offsets
        (hits,) = np.nonzero(self.hit)
        doc_rows = owners(doc_offsets, hits)
        # Adding the document index splits runs of consecutive hits at document boundaries.
        (run_starts,) = np.nonzero(np.diff(hits + doc_rows, prepend=-2) > 1)
        starts = hits[run_starts] - doc_offsets[doc_rows[run_starts]]
        spans = to_struct_array(
            start=starts, stop=starts + np.diff(run_starts, append=len(hits))
        )
        item_ids = (
            sorted(self.items.get(row, set()) - {None})
            for row in range(len(doc_offsets) - 1)
        )
        return to_struct_array(
            n_words=np.diff(doc_offsets),
            n_hit=np.diff(np.searchsorted(hits, doc_offsets)),
            spans=to_list_array(spans, np.searchsorted(hits[run_starts], doc_offsets)),
            items=pa.array(item_ids, pa.list_(pa.string())),
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add a ``contamination`` struct column describing each text's overlap with the benchmark.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Each item is split into sliding windows of
    ``window_words`` words; a shorter item is one window, and one without words has none. Fields:

    - ``n_words`` and ``n_hit``: the total word count and the count inside matched windows.
    - ``spans``: runs of matched words, as zero-based ``start`` and exclusive ``stop`` positions.
    - ``items``: the distinct ids of the matched items, sorted as strings. An item with a null id
      still produces matches but is not listed.

    A null text has no words. All rows and columns of ``docs_df`` are preserved, including duplicate
    rows, but an existing ``contamination`` column is replaced. An empty benchmark matches nothing.
    """
    return docs_df.withColumn(
        "contamination",
        _build_contamination_column(col(quoted(text)), benchmark_df, window_words),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, where ``find_contamination`` finds no match."""
    return docs_df.filter(
        _build_contamination_column(col(quoted(text)), benchmark_df, window_words)[
            "n_hit"
        ]
        == 0
    )


def _build_contamination_column(
    text: Column, benchmark_df: DataFrame, window_words: int
) -> Column:
    folder, file_names = _build_search_tables(benchmark_df, window_words)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded_name, table = None, None
        for texts in batches:
            chunks = (texts[rows] for rows in slice_by_text_size(texts))
            accumulators = [
                MatchAccumulator(split_words(chunk, ALPHANUMERIC)) for chunk in chunks
            ]
            for file_name in sorted(file_names, key=lambda name: name != loaded_name):
                if file_name != loaded_name:
                    with folder.open(file_name) as file:
                        loaded_name, table = file_name, pickle.load(file)
                for accumulator in accumulators:
                    accumulator.search(table)
            yield pa.concat_arrays(
                [accumulator.as_column() for accumulator in accumulators]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(scan_batches, CONTAMINATION_SCHEMA).asNondeterministic()(
        text.cast("string")
    )


def _build_search_tables(
    benchmark_df: DataFrame, window_words: int
) -> tuple[TaskFolder, list[str]]:
    """Write one search table per ``TABLE_TEXT_BYTES`` of text; return the folder and file names."""
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    spark = benchmark_df.sparkSession
    folder = resolve_task_folder(spark, create_scratch_dir(spark))
    items_df = benchmark_df.selectExpr(
        "STRING(item_id) AS item_id", "STRING(text) AS text"
    )
    (total_bytes,) = items_df.agg(F.sum(octet_length("text"))).first()
    n_tables = lit(math.ceil((total_bytes or 1) / TABLE_TEXT_BYTES))

    def write_search_table(shard: pa.Table) -> pa.Table:
        file_name = f"table-{shard['table'][0].as_py()}"
        with folder.create(file_name) as file:
            file.write(cloudpickle.dumps(SearchTable(shard, window_words)))
        return pa.table({"name": [file_name]})

    sharded_df = items_df.distinct().withColumn(
        "table", pmod(xxhash64("item_id", "text"), n_tables)
    )
    files_df = sharded_df.groupBy("table").applyInArrow(
        write_search_table, "name string"
    )
    return folder, [row.name for row in files_df.collect()]
