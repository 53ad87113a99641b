"""Identify a document's language from its text, declared language tag and host.

    P(language | all)  ~  P(text | language) x P(declared tag | language) x P(language | host)

The first factor comes from the trigram model. The other two are estimated from the corpus itself:
each text's normalized likelihoods act as one soft vote, and the votes are summed by group. Priors
are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards corpus.
Each text's own vote is subtracted (leave-one-out) to avoid double counting.
"""

import uuid
from collections.abc import Collection, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    lit,
    lower,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnLike, as_column, quoted
from tallyhouse.llm.batches import to_struct_array, apply_text_udf
from tallyhouse.llm.language_model import LIKELIHOOD_SCHEMA, UNDETERMINED, LanguageModel
from tallyhouse.llm.markup import extract_domain, extract_host, extract_tld
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import DOUBLE, TEXT, make_schema
from tallyhouse.sources.scratch import stored

MIN_CONFIDENCE = 0.65

# Weight of the parent level's prior, as a pseudo-count of texts.
PARENT_PRIOR_WEIGHT = 5.0
# Assumed accuracy of a declared tag or country-code suffix before any votes are counted.
TAG_WEIGHT = 0.9
SUFFIX_WEIGHT = 0.5
# Uniform probability mass mixed into each factor so metadata cannot override unambiguous text.
PRIOR_SMOOTHING = 0.02

# Country-code suffixes with a single dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

HOST_LEVELS = ("suffix", "domain", "host")
PREDICTION_SCHEMA = make_schema(language=TEXT, confidence=DOUBLE, text_language=TEXT)


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    keep_columns: Sequence[str] = ("doc_id",),
    *,
    text: ColumnLike = "text",
    address: ColumnLike | None = None,
    declared: ColumnLike | None = None,
) -> DataFrame:
    """Return ``keep_columns``, the predicted ``language`` and its ``confidence`` for each row.

    ``address`` is a URL or hostname, and ``declared`` is the language code in the markup. Either is
    ignored if null or omitted. ``text_language`` is the prediction from the text alone. Ties go to
    the code that sorts first. A text that matches no trained language is ``und``; one that is null
    or has no letters is ``und`` with confidence 0 and contributes no vote. Duplicate rows each
    count. Other columns are ignored, and output columns replace kept columns of the same name.
    """
    features_df = docs_df.select(
        struct(*map(quoted, keep_columns)).alias("kept"),
        apply_text_udf(model.likelihoods, LIKELIHOOD_SCHEMA, as_column(text)).alias(
            "text"
        ),
        extract_host(_optional_string_column(address)).alias("host"),
        lower(_optional_string_column(declared)).alias("tag"),
    )
    host_columns = {
        "domain": extract_domain(col("host")),
        "suffix": extract_tld(col("host")),
    }
    scored_df = stored(
        features_df.select("kept", "text.*", "host", "tag").withColumns(host_columns)
    )

    enriched_df, corpus_votes, tagged_votes = _with_votes(
        scored_df, len(model.languages)
    )

    def predict(rows: pa.Array) -> pa.Array:
        return _predict_languages(rows, model.languages, corpus_votes, tagged_votes)

    features = struct(*enriched_df.drop("kept", "host", "domain").columns)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    predictions_df = enriched_df.select(
        "kept", arrow_udf(predict, PREDICTION_SCHEMA).asNondeterministic()(features)
    )
    names = (
        name
        for name in scored_df.select("kept.*").columns
        if name.lower() not in PREDICTION_SCHEMA.names
    )
    passthrough_columns = (col("kept")[name].alias(name) for name in names)
    return predictions_df.toDF("kept", "verdict").select(
        *passthrough_columns, "verdict.*"
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_confidence: float = MIN_CONFIDENCE,
    text: ColumnLike = "text",
    address: ColumnLike | None = None,
    declared: ColumnLike | None = None,
) -> DataFrame:
    """Return the rows, unchanged, classified in ``languages`` with at least ``min_confidence``.

    Defaults to all trained languages. Texts that are null or have no letters are always dropped.
    A model with no trained languages cannot distinguish the remaining texts, so it keeps them all.
    """
    allowed_languages = list(languages or model.languages[:-1] or model.languages)
    join_key = f"_key_{uuid.uuid4().hex}"
    # Identical inputs get the same prediction, so their hash can be the join key instead of an id.
    inputs = [
        struct(c.isNull(), c)
        for c in map(_optional_string_column, (text, address, declared))
    ]
    keyed_df = docs_df.withColumn(
        join_key, array(*(xxhash64(lit(salt), *inputs) for salt in (0, 1)))
    )
    predictions_df = identify_languages(
        keyed_df, model, [join_key], text=text, address=address, declared=declared
    )
    is_accepted = col("language").isin(allowed_languages) & (
        col("confidence") >= min_confidence
    )
    rejected_df = (
        predictions_df.filter(~is_accepted | (col("confidence") == 0))
        .select(join_key)
        .distinct()
    )
    return lookup_join(keyed_df, rejected_df, [join_key], "anti").drop(join_key)


def _optional_string_column(column: ColumnLike | None) -> Column:
    return (lit(None) if column is None else as_column(column)).cast("string")


def _with_votes(
    scored_df: DataFrame, n_languages: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Add vote sums by tag and ``HOST_LEVELS``; also return totals for all rows and tagged rows."""

    def sum_votes(
        df: DataFrame, group_columns: Sequence[str], alias: str = "votes"
    ) -> DataFrame:
        sums = ", ".join(f"sum(votes[{i}])" for i in range(n_languages))
        return df.groupBy(*group_columns).agg(expr(f"array({sums})").alias(alias))

    votes_df = scored_df.filter("n_letters > 0").withColumnRenamed(
        "likelihood", "votes"
    )
    subtotals_df = stored(sum_votes(votes_df, [*HOST_LEVELS, "tag"]))
    hosts_df = sum_votes(
        subtotals_df.filter("host IS NOT NULL"), HOST_LEVELS, "host_votes"
    )
    for level in ("domain", "suffix"):
        hosts_df = lookup_join(
            hosts_df,
            sum_votes(subtotals_df, [level], f"{level}_votes"),
            [level],
            "left",
        )
    enriched_df = lookup_join(
        scored_df, hosts_df.drop("domain", "suffix"), ["host"], "left"
    )
    enriched_df = lookup_join(
        enriched_df, sum_votes(subtotals_df, ["tag"], "tag_votes"), ["tag"], "left"
    )
    totals = dict(
        sum_votes(
            subtotals_df.withColumn("tag", col("tag").isNotNull()), ["tag"]
        ).collect()
    )
    untagged_votes, tagged_votes = (
        np.array(totals.get(has_tag, [0.0] * n_languages)) for has_tag in (False, True)
    )
    return enriched_df, untagged_votes + tagged_votes, tagged_votes


def _predict_languages(
    rows: pa.StructArray,
    languages: Sequence[str],
    corpus_votes: np.ndarray,
    tagged_votes: np.ndarray,
) -> pa.StructArray:
    n_languages = len(languages)

    def field_to_matrix(name: str) -> np.ndarray:
        return (
            rows.field(name)
            .fill_null([0.0] * n_languages)
            .flatten()
            .to_numpy()
            .reshape(-1, n_languages)
        )

    def match_field(name: str, value_sets: Iterable[Sequence[str]]) -> np.ndarray:
        masks = (
            pc.is_in(rows.field(name), pa.array(values, pa.string()))
            for values in value_sets
        )
        return np.column_stack([mask.to_numpy(zero_copy_only=False) for mask in masks])

    def leave_one_out(votes: np.ndarray) -> np.ndarray:
        return np.maximum(votes - likelihood, 0)

    likelihood = field_to_matrix("likelihood")
    suffix_matches = match_field(
        "suffix", (COUNTRY_SUFFIXES.get(code, ()) for code in languages)
    )
    prior = _normalize_weights(
        (1 - SUFFIX_WEIGHT) * _normalize_weights(1 + corpus_votes)
        + SUFFIX_WEIGHT * suffix_matches
    )
    for level in HOST_LEVELS:
        prior = _normalize_weights(
            leave_one_out(field_to_matrix(f"{level}_votes"))
            + PARENT_PRIOR_WEIGHT * prior
        )

    # Estimate P(this row's tag | language) from the tagged texts.
    tag_prior = np.where(
        match_field("tag", zip(languages)), TAG_WEIGHT, (1 - TAG_WEIGHT) / n_languages
    )
    smoothed_tag_votes = (
        leave_one_out(field_to_matrix("tag_votes")) + PARENT_PRIOR_WEIGHT * tag_prior
    )
    tag_likelihood = smoothed_tag_votes / (
        leave_one_out(tagged_votes) + PARENT_PRIOR_WEIGHT
    )
    tag_likelihood[rows.field("tag").is_null().to_numpy(zero_copy_only=False)] = 1

    prior, tag_likelihood = (
        (1 - PRIOR_SMOOTHING) * factor + PRIOR_SMOOTHING / n_languages
        for factor in (prior, tag_likelihood)
    )
    posterior = _normalize_weights(likelihood * tag_likelihood * prior)
    has_letters = rows.field("n_letters").to_numpy() > 0

    def get_top_language(probs: np.ndarray) -> pa.Array:
        indices = np.where(
            has_letters, probs.argmax(axis=1), languages.index(UNDETERMINED)
        )
        return pa.array(languages).take(indices)

    return to_struct_array(
        language=get_top_language(posterior),
        confidence=posterior.max(axis=1) * has_letters,
        text_language=get_top_language(likelihood),
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
