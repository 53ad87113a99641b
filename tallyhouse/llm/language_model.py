"""Naive Bayes language classifier over hashed byte trigrams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, struct, xxhash64

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.batches import (
    to_list_array,
    to_struct_array,
    slice_by_text_size,
    to_utf8_buffer,
)
from tallyhouse.operators.joins import lookup_join

# ISO 639 code for an undetermined language.
UNDETERMINED = "und"

TEXTS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 250

HASH_BITS = 16
NUM_HASH_BUCKETS = 1 << HASH_BITS
# Fraction of each language's probability mass spread uniformly over all trigrams, seen or unseen.
SMOOTHING = 0.05
# Each byte is part of three trigrams, which naive Bayes would count as independent evidence.
TRIGRAM_OVERLAP = 3

SPACE_BYTE = ord(" ")
LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or bytes([b]).isalpha() else SPACE_BYTE for b in range(256)
).lower()

LIKELIHOOD_SCHEMA = "n_letters long, likelihood array<double>"


class LanguageModel(NamedTuple):
    """Trigram log-probabilities by language. The last entry, ``und``, is a uniform distribution."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_letters`` in bytes and normalized ``likelihood`` per language."""
        buckets, offsets = hash_trigrams(texts)
        counts = np.diff(offsets)
        scores = np.zeros((len(texts), len(self.languages)))
        for language_index, log_probs in enumerate(self.log_chances):
            sums = np.add.reduceat(
                log_probs.take(buckets), offsets[:-1][counts > 0], dtype=np.float64
            )
            scores[counts > 0, language_index] = sums / TRIGRAM_OVERLAP
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        probs = (exp_scores / exp_scores.sum(axis=1, keepdims=True)).ravel()
        row_offsets = np.arange(len(texts) + 1) * len(self.languages)
        return to_struct_array(
            n_letters=counts, likelihood=to_list_array(probs, row_offsets)
        )


def hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte; return the buckets and per-text offsets."""
    data, offsets = to_utf8_buffer(texts)
    padded = np.insert(
        np.frombuffer(data.translate(LETTER_TRANSLATION_TABLE), np.uint8),
        offsets,
        SPACE_BYTE,
    ).astype("u4")
    (letter_positions,) = np.nonzero(padded[1:-1] != SPACE_BYTE)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[letter_positions]
    buckets = (trigrams * np.uint32(0x9E3779B1) >> 32 - HASH_BITS).astype(np.intp)
    return buckets, np.searchsorted(letter_positions, offsets + np.arange(len(offsets)))


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    *,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on up to ``texts_per_language`` distinct full texts per label, sampled by hash.

    Rows with no label or text, or labelled ``und``, are ignored, as are labels whose sampled texts
    have no letters. With no usable training data, the model contains only ``und``.
    """
    select_exprs = (
        f"lower(trim({quoted(label)})) AS label",
        f"STRING({quoted(text)}) AS text",
    )
    valid_df = labelled_df.selectExpr(*select_exprs).filter(
        f"label NOT IN ('', '{UNDETERMINED}') AND text != ''"
    )
    valid_df = valid_df.withColumn("draw", xxhash64("label", "text"))
    # Sample one text per hash bucket so that no task has to process all of a language's texts.
    sample_buckets = valid_df.groupBy("label", pmod("draw", lit(texts_per_language)))
    sampled_df = lookup_join(
        valid_df,
        sample_buckets.agg(F.min("draw").alias("draw")).select("draw"),
        ["draw"],
        "semi",
    )

    def count_trigrams(batches):
        for batch in batches:
            for language in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                counts = sum(
                    np.bincount(
                        hash_trigrams(texts[rows])[0], minlength=NUM_HASH_BUCKETS
                    )
                    for rows in slice_by_text_size(texts)
                )
                (buckets,) = np.nonzero(counts)
                columns = [pa.repeat(language, len(buckets)), buckets, counts[buckets]]
                yield pa.record_batch(columns, ["label", "slot", "n"])

    partial_counts_df = sampled_df.distinct().mapInArrow(
        count_trigrams, "label string, slot long, n long"
    )
    totals_df = partial_counts_df.groupBy("label", "slot").agg(F.sum("n").alias("n"))
    histograms_df = totals_df.groupBy("label").agg(
        collect_list(struct("slot", "n")).alias("counts")
    )
    histograms = histograms_df.orderBy("label").limit(MAX_LANGUAGES + 1).toArrow()
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} names more than {MAX_LANGUAGES} languages.")

    probs = np.full(
        (len(histograms) + 1, NUM_HASH_BUCKETS),
        SMOOTHING / NUM_HASH_BUCKETS,
        np.float32,
    )
    probs[-1] = 1 / NUM_HASH_BUCKETS
    for language_probs, counts in zip(probs, histograms["counts"]):
        buckets, n = (column.to_numpy() for column in counts.values.flatten())
        language_probs[buckets] += (1 - SMOOTHING) * n / n.sum()
    return LanguageModel(
        (*histograms["label"].to_pylist(), UNDETERMINED), np.log(probs)
    )
