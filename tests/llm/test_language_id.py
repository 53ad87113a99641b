"""Tests for language identification on two synthetic languages and held-out sample documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tallyhouse.llm import markup
from tallyhouse.llm.language_id import (
    PRIOR_SMOOTHING,
    PARENT_PRIOR_WEIGHT,
    identify_languages,
    filter_by_language,
)
from tallyhouse.llm.language_model import train_language_model
from tallyhouse.llm.queries import read_corpus_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.samples import make_df, rows_of

URL_DOCUMENTS_SCHEMA = "doc_id long, text string, url string, declared string"
# These words are equally frequent in both languages, so the text alone is ambiguous.
NEUTRAL_TEXT = "zzz qqq www"
GERMAN = generate_text(30, 1, "yo")
FRENCH = generate_text(30, 1, "xa")


@pytest.fixture(scope="module")
def model(spark):
    def make_training_text(language: str) -> str:
        letters = generate_text(2000, 0, language).encode().replace(b" ", b"")[:9000]
        return f"{letters.decode(errors='ignore')} {f'{NEUTRAL_TEXT} ' * 50}"

    rows = [
        (make_training_text("yo"), "de"),
        (make_training_text("xa"), " FR"),
        (None, "es"),
        ("123", "it"),
        ("abc", None),
    ]
    return train_language_model(make_df(rows, "text string, lang string"))


def predict_languages(model, rows: list[tuple]) -> dict:
    docs_df = make_df(rows, URL_DOCUMENTS_SCHEMA)
    predictions = identify_languages(
        docs_df, model, address="url", declared="declared"
    ).collect()
    return {row.doc_id: row for row in predictions}


def test_trains_only_on_labeled_texts_containing_letters(model):
    assert model.languages == ("de", "fr", "und")
    np.testing.assert_allclose(np.exp(model.log_chances).sum(axis=1), 1, rtol=1e-4)


def test_accuracy_on_held_out_documents(spark, sample_archive):
    docs_df = read_corpus_table(spark, sample_archive, "documents")
    is_held_out = pmod(xxhash64("text"), lit(3)) == 0
    trained_model = train_language_model(
        docs_df.filter(~is_held_out), texts_per_language=40
    )
    predictions_df = identify_languages(
        docs_df.filter(is_held_out), trained_model, ["lang"], address="source"
    )
    assert predictions_df.selectExpr("avg(int(lang = language))").first()[0] > 0.97


def test_context_resolves_ambiguous_text_without_overriding_clear_text(model):
    context = [(None, GERMAN, "http://a.first.org/", "de")] * 40
    context += [(None, FRENCH, "http://b.first.org/", "fr")] * 10
    context += [(None, FRENCH, "https://second.net", "fr")] * 30
    cases = {
        1: (NEUTRAL_TEXT, None, "fr", "fr"),
        2: (NEUTRAL_TEXT, None, "DE", "de"),
        3: (NEUTRAL_TEXT, "http://B.first.org:80/x", None, "fr"),
        4: (NEUTRAL_TEXT, "http://new.first.org/", None, "de"),
        5: (NEUTRAL_TEXT, "http://unseen.net/", None, "fr"),
        6: (NEUTRAL_TEXT, "http://unseen.at/", None, "de"),
        7: (FRENCH, "http://a.first.org/", "de", "fr"),
    }
    predictions = predict_languages(
        model, [*context, *((doc_id, *case[:3]) for doc_id, case in cases.items())]
    )
    assert {doc_id: predictions[doc_id].language for doc_id in cases} == {
        doc_id: case[3] for doc_id, case in cases.items()
    }
    assert min(predictions[doc_id].confidence for doc_id in cases) > 0.65


def test_posterior_uses_smoothed_leave_one_out_prior(model):
    rows = [
        (0, NEUTRAL_TEXT, "a.x.org"),
        (1, GERMAN, "a.x.org"),
        (2, FRENCH, "b.x.org"),
    ]
    rows += [(3, FRENCH, "y.org"), (4, FRENCH, "y.org"), (5, GERMAN, "z.com")]
    scores = model.likelihoods(pa.array([text for _, text, _ in rows]))
    likelihoods = np.array(scores.field("likelihood").to_pylist())
    prior = (1 + likelihoods.sum(axis=0)) / (3 + len(rows))
    for peer_likelihoods in (likelihoods[1:5], likelihoods[1:3], likelihoods[1:2]):
        prior = (peer_likelihoods.sum(axis=0) + PARENT_PRIOR_WEIGHT * prior) / (
            len(peer_likelihoods) + PARENT_PRIOR_WEIGHT
        )
    unnormalized_posterior = likelihoods[0] * (
        (1 - PRIOR_SMOOTHING) * prior + PRIOR_SMOOTHING / 3
    )
    predictions = predict_languages(model, [(*row, None) for row in rows])
    assert predictions[0].confidence == pytest.approx(
        unnormalized_posterior.max() / unnormalized_posterior.sum()
    )


def test_filter_handles_edge_cases_and_preserves_columns(model):
    rejected_texts = [None, "", "12 + 34", "это совсем другой язык"]
    texts = [*rejected_texts, generate_text(300_000, 3), FRENCH, FRENCH, GERMAN]
    docs_df = with_conflicting_columns(
        documents(texts, [0, 1, 2, 3, 3, 5, 5, None], [None, *"abcdeef"])
    )
    filtered_df = filter_by_language(docs_df, model, address="source")
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id", "source") == [
        (None, "f"),
        (3, "d"),
        (5, "e"),
        (5, "e"),
    ]
    assert rows_of(filter_by_language(docs_df, model, ["de"]), "doc_id") == [(None,)]


def test_empty_tables(model):
    assert identify_languages(documents([]), model).isEmpty()
    untrained_model = train_language_model(documents([]))
    assert rows_of(
        filter_by_language(documents([None, "1", FRENCH]), untrained_model), "doc_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "html, declared, words",
    [
        ('<HTML class=x LANG="pt-BR"><p>a&amp;b</p>', "pt", "a b"),
        (
            "<html xml:lang=de><script>t='</p>'</script>a<!-- <b> -->b<style>p{}",
            "de",
            "a b",
        ),
        (
            '<html><meta content="fr" http-equiv="Content-Language">1 < 2 <a',
            "fr",
            "1 < 2",
        ),
        ('<html lang="english"><p lang="es">a', None, "a"),
    ],
)
def test_extracts_declared_language_and_visible_text(html, declared, words):
    html_col = col("html")
    extracted_df = make_df([(html,)], "html string").select(
        markup.extract_declared_language(html_col),
        markup.extract_visible_text(html_col),
    )
    assert [
        (code, " ".join(text.split())) for code, text in extracted_df.collect()
    ] == [(declared, words)]


def test_extracts_host_domain_and_tld():
    expected = {
        "https://me@M.Shop.example.co.uk.:8/a.b": (
            "m.shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "//a.example.org?x": ("a.example.org", "example.org", "org"),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", None),
        "wiki": ("wiki", "wiki", None),
        "": (None, None, None),
    }
    host = markup.extract_host(col("url"))
    urls_df = make_df([(url,) for url in expected], "url string")
    parsed_df = urls_df.select(
        "url", struct(host, markup.extract_domain(host), markup.extract_tld(host))
    )
    assert {url: tuple(parts) for url, parts in parsed_df.collect()} == expected
