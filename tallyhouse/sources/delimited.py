"""Parse Latin-1 CSV files with RFC 4180 quoting.

Headers vary in spelling, order and length across the files of a release. Spark's CSV source applies
one schema to a whole folder and reads each multiline file in a single task, so files are instead
read as text and parsed with built-in expressions. A quote opens a quoted field only at the start of
the field and is literal elsewhere; an unterminated field extends to the end of the file.

Files are processed in *chunks*: rows whose ``text`` holds complete records from one file. Chunks
are numbered by ``part``; part 0 contains the header and ``is_last`` flags the final chunk. If a
record is too large to hold, it is skipped and all of the file's chunks are flagged ``incomplete``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tallyhouse.functions.columns import prevent_inlining
from tallyhouse.operators.joins import lookup_join

ENCODING = "ISO-8859-1"

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_QUOTED_FIELD = f'(?s)"({_QUOTED_TEXT})"?(.*)'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def files_to_chunks(files_df: DataFrame) -> DataFrame:
    """Decode each file's binary ``content`` into a single chunk, without a shuffle."""
    chunk_exprs = ("0L AS part", "true AS is_last", "false AS incomplete")
    return files_df.selectExpr(
        "*", *chunk_exprs, f"decode(content, '{ENCODING}') AS text"
    ).drop("content")


def parse_headers(chunks_df: DataFrame) -> DataFrame:
    """Parse each file's first record into a ``header`` array, which is empty for an empty file."""
    first_chunks_df = chunks_df.filter("part = 0").withColumn(
        "record", regexp_extract("text", _RECORD, 0)
    )
    header = when(col("record") == "", array()).otherwise(_fields(col("record")))
    return first_chunks_df.withColumn("header", prevent_inlining(header)).drop(
        "text", "record"
    )


def split_into_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into records, each with its ``text`` and zero-based ``number`` in the chunk."""
    other_columns = [name for name in chunks_df.columns if name != "text"]
    exploded = posexplode(regexp_extract_all("text", lit(_RECORD), 0)).alias(
        "number", "text"
    )
    return chunks_df.select(*other_columns, exploded)


def records(chunks_df: DataFrame, num_partitions: int = 0) -> DataFrame:
    """Parse chunks into one row per record, with a ``fields`` array and an ``is_header`` flag.

    Empty lines are skipped. If ``num_partitions`` is set, records are repartitioned before their
    fields are parsed.
    """
    records_df = split_into_records(chunks_df).selectExpr(
        "*", "part = 0 AND number = 0 AS is_header"
    )
    records_df = (
        records_df.repartition(num_partitions) if num_partitions else records_df
    )
    return records_df.withColumn("fields", prevent_inlining(_fields(col("text")))).drop(
        "text"
    )


def parse_numbered_records(chunks_df: DataFrame) -> DataFrame:
    """Like ``records``, but add each record's ``record_no`` within its file (0 for the header)."""
    file_window = Window.partitionBy("file_id").orderBy("part")
    running_count = (
        F.sum(regexp_count("text", lit(_RECORD))).over(file_window).alias("earlier")
    )
    offsets_df = chunks_df.filter("NOT is_last").select(
        "file_id", expr("part + 1 AS part"), running_count
    )
    records_df = records(
        lookup_join(chunks_df, offsets_df, ["file_id", "part"], "left")
    )
    return records_df.withColumn(
        "record_no", expr("coalesce(earlier, 0) + number")
    ).drop("earlier")


def _fields(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, unquote_field)).otherwise(
        split(record, ",")
    )
