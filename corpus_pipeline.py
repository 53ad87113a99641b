"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents`` and ``benchmark`` tables. Every stage except the last returns a subset of the rows
of ``docs`` and preserves all columns, including extra ones. See each operator for how it handles
nulls, duplicates and unusual text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from tallyhouse.llm.batches import use_small_batches
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language_id import filter_by_language
from tallyhouse.llm.language_model import train_language_model
from tallyhouse.llm.line_dedup import drop_boilerplate
from tallyhouse.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.queries import END_OF_DOCUMENT, read_corpus_table
from tallyhouse.llm.tokens import load_tokenizer
from tallyhouse.sources.scratch import stored


def _free_memory_for_python_workers(spark: SparkSession) -> None:
    """Reduce batch sizes and trigger executor GC to release heap allocated by earlier stages.

    Python workers use memory outside the JVM heap, and the heap only shrinks after a full GC.
    """
    use_small_batches(spark)
    num_cores = spark.sparkContext.defaultParallelism
    one_row_per_core = spark.range(num_cores, numPartitions=num_cores)
    gc_calls = one_row_per_core.selectExpr("java_method('java.lang.System', 'gc')")
    gc_calls.write.format("noop").mode("append").save()


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Drops documents whose text is null, has no letters or matches no known language. ``lang`` is
    left unchanged, and a document's own label is not used to classify it.
    """
    _free_memory_for_python_workers(spark)
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, model, address="source")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and drop documents with only such lines.

    ``n_chars`` is recomputed, and is null when the text is null.
    """
    return drop_boilerplate(docs).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest ``doc_id`` per cluster.

    Exact duplicate rows are reduced to one. Rows with no ID or no words are always kept.
    """
    _free_memory_for_python_workers(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; null texts are kept."""
    _free_memory_for_python_workers(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 1,024-token sequence.

    A null text produces a single chunk containing only the end-of-document token.
    """
    _free_memory_for_python_workers(spark)
    return pack_pieces(tokenize_and_split(docs, load_tokenizer(), END_OF_DOCUMENT))


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
