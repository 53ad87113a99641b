"""Corpus queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

The input tables are ``documents``, ``pages``, ``embeddings`` and ``benchmark``; see ``README.md``
for schemas. Queries never modify ``data_dir``: files go to a scratch directory and are read back.
"""

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    size,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_id import MIN_CONFIDENCE, identify_languages
from tallyhouse.llm.language_model import UNDETERMINED, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import strip_boilerplate
from tallyhouse.llm.markup import extract_declared_language, extract_visible_text
from tallyhouse.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.tokens import load_tokenizer
from tallyhouse.llm.vector_search import find_nearest_neighbours
from tallyhouse.llm.warc import read_archive, write_archive
from tallyhouse.sources.scratch import create_scratch_dir

# WARC records require a capture timestamp, which the pages table does not have.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
QUERY_SPACING = 50
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_equivalent_sql(name: str) -> str:
    """Load the brute-force DuckDB SQL equivalent of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read back record metadata."""
    archive_dir = create_scratch_dir(spark)
    write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_TIME
    )
    return read_archive(spark, archive_dir, payloads=False)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence notices and their most restrictive terms."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    license_ids = array_join(array_sort(array_distinct("licenses.license")), ",")
    return scanned.select(
        "doc_id",
        size("licenses").cast("long").alias("n_notices"),
        license_ids.alias("license_ids"),
        "license_terms",
        col("licenses").alias("notices"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five cosine neighbours, excluding self, for each vector id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, k=5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contaminated words and matched benchmark items per document, using word 10-grams."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        find_contamination(docs, benchmark)
        .select("doc_id", "contamination.*")
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "BIGINT(size(items)) AS n_items",
            "sha2(array_join(items, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
        )
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and count the removals per document."""
    cleaned = strip_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "text", "BIGINT(size(removed_lines)) AS n_removed"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, load_tokenizer(), END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking at 80% word-bigram similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=2, percent=80)
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model trained on document labels.

    Each row has either a ``doc_id`` or a ``page_id``. Pages use their markup and URL as additional
    signals, and documents use their source.
    """
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    parsed_pages = pages.select(
        "page_id",
        extract_visible_text(col("html")).alias("text"),
        col("url").alias("source"),
        extract_declared_language(col("html")).alias("declared"),
    )
    corpus = docs.select("doc_id", "text", "source").unionByName(
        parsed_pages, allowMissingColumns=True
    )
    predictions = identify_languages(
        corpus,
        train_language_model(docs),
        ["doc_id", "page_id", "declared"],
        address="source",
        declared="declared",
    )
    is_confident = (col("language") != UNDETERMINED) & (
        col("confidence") >= MIN_CONFIDENCE
    )
    return predictions.withColumn("kept", is_confident)
