"""Remove boilerplate lines that appear on many different sites.

Line frequency is measured in distinct sites, so neither one large site nor duplicate pages within
it can make a line count as boilerplate. Site counts are estimated with HyperLogLog sketches, which
stay small at any cardinality. Exact counts are computed only for estimates near the threshold.
"""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import prevent_inlining, quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import stored

MIN_SITES = 10

HLL_PRECISION = 12
HLL_STANDARD_ERROR = 1.04 / math.sqrt(2**HLL_PRECISION)
# Trust an estimate only if it is this many standard errors, plus one site, from the threshold.
ERROR_MARGIN_SIGMAS = 6

WHITESPACE = " \t\n\v\f\r"


def extract_line_occurrences(
    docs: DataFrame, text: str = "text", site: str = "source"
) -> DataFrame:
    """Return ``text_key``, ``line_no``, ``line_hash`` and ``site_hash`` for each non-blank line."""
    text_col = col(quoted(text)).cast("string")
    site_col = col(quoted(site))
    texts = docs.select(
        _text_key(text_col).alias("text_key"),
        when(site_col.isNotNull(), xxhash64(site_col)).alias("site_hash"),
        text_col.alias("text"),
    )
    lines = texts.select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
    trimmed = btrim("line", lit(WHITESPACE))
    line_hash = xxhash64(trimmed).alias("line_hash")
    return lines.filter(trimmed != "").select(
        "text_key", "line_no", line_hash, "site_hash"
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES
) -> DataFrame:
    """Return each ``line_hash`` that appears on at least ``min_sites`` distinct sites.

    ``sites`` holds the site count, and ``exact`` is false when that count is an estimate.
    """
    margin = 1 + ERROR_MARGIN_SIGMAS * HLL_STANDARD_ERROR * min_sites
    estimates = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site_hash", HLL_PRECISION)).alias("sites")
    )
    candidates = stored(estimates.filter(col("sites") >= min_sites - margin))
    above_margin = col("sites") > min_sites + margin
    borderline_hashes = candidates.filter(~above_margin).select("line_hash")
    borderline_lines = lookup_join(
        occurrences, borderline_hashes, ["line_hash"], "semi"
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        count_distinct("site_hash").alias("sites")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites).withColumn(
        "exact", lit(True)
    )
    return (
        candidates.filter(above_margin)
        .withColumn("exact", lit(False))
        .unionByName(confirmed)
    )


def strip_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    text: str = "text",
    site: str = "source",
    report: str = "removed_lines",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from each document.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are never
    removed, and remaining lines keep their bytes and order. The ``report`` column lists the
    zero-based numbers of removed lines and overwrites any column of that name. Documents with a
    null site are cleaned but do not contribute to site counts. Null text stays null. All rows,
    including duplicates, and all other columns are preserved.
    """
    occurrences = stored(extract_line_occurrences(docs, text, site))
    boilerplate = find_boilerplate_lines(occurrences, min_sites).select("line_hash")
    join_key, lines_name = (
        f"_{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "lines")
    )
    removals = (
        lookup_join(occurrences, boilerplate, ["line_hash"], "semi")
        .groupBy(col("text_key").alias(join_key))
        .agg(sort_array(collect_set("line_no")).alias(report))
    )
    text_col = col(quoted(text)).cast("string")
    removed_indices = col(quoted(report))
    joined = lookup_join(
        docs.drop(report).withColumn(join_key, _text_key(text_col)),
        removals,
        [join_key],
        "left",
    )
    with_lines = joined.withColumn(
        lines_name,
        prevent_inlining(when(removed_indices.isNotNull(), split(text_col, "\n"))),
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_name) - 1), removed_indices
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col(lines_name)[i]), "\n"
    )
    output_columns = {
        text: when(removed_indices.isNull(), text_col).otherwise(cleaned_text),
        report: coalesce(removed_indices, array()),
    }
    return with_lines.withColumns(output_columns).drop(join_key, lines_name)


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Apply ``strip_boilerplate`` and drop rows that contained only boilerplate."""
    report = f"_removed_{uuid.uuid4().hex}"
    cleaned = strip_boilerplate(docs, min_sites, text=text, site=site, report=report)
    return cleaned.filter((size(report) == 0) | col(quoted(text)).rlike(r"\S")).drop(
        report
    )


def _text_key(text: Column) -> Column:
    """Return a content hash to join on instead of an ID, as identical texts lose the same lines."""
    return unhex(substring(sha2(text, 256), 1, 32))
