import random
import re
from collections import Counter

import numpy as np
import pytest

from panelwright.llm import queries
from panelwright.llm.corpus import read_table
from panelwright.llm.language_id import (
    identify_document_languages,
    identify_page_languages,
    extract_page_features,
)
from panelwright.llm.language_model import (
    NUM_HASH_BUCKETS,
    fit_language_model,
    hash_ngrams,
)
from tests.llm.texts import EDGE_CASE_ROWS, collect_row_counts, read_table_rows

ENGLISH = "the weather with which they thought of going through the night was nothing short of wonderful"
GERMAN = "die schönen Mädchen müssen heute früh zur Schule gehen und schreiben sich lustige Briefe"


@pytest.fixture
def model(make_table):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, " DE"),
        (3, "unlabelled", None),
        (4, None, "fr"),
        (5, "123", "es"),
    ]
    return fit_language_model(make_table(rows, texts=("text", "lang")))


@pytest.fixture
def make_pages(make_table):
    return lambda rows: make_table(rows, "page_id", ("url", "html"))


def test_identifies_held_out_document_languages_from_text_alone(spark, data_dir):
    documents_df = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents_df.filter("doc_id % 2 = 0"))
    expected = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = identify_document_languages(
        documents_df.filter("doc_id % 2 = 1"), model
    ).collect()
    assert np.mean([row.language == expected[row.doc_id] for row in predictions]) > 0.97


def test_query_matches_language_in_url_path(spark, data_dir):
    expected = {
        page_id: re.search(r"/(\w\w)/", url)[1]
        for page_id, url in read_table_rows(data_dir, "pages", "page_id", "url")
    }
    predictions = queries.page_languages(spark, data_dir).collect()
    assert sorted(row.page_id for row in predictions) == sorted(expected)
    assert (
        np.mean([row.language == expected[row.page_id] for row in predictions]) > 0.98
    )


def test_extracts_text_and_declared_language_from_html(make_pages):
    pages = [
        "<HTML data-lang='xx' LANG='de-AT'><script>a('</p>')</script>"
        "<nav><b>menu</b></nav><!-- c -->1 < 2<footer>f</footer>",
        '<meta content="fr" http-equiv="Content-Language"><nav>never closed <style>p{}',
        None,
    ]
    result_df = extract_page_features(
        make_pages((page_id, None, html) for page_id, html in enumerate(pages))
    ).sort("page_id")
    assert [(row.text.strip(), row.declared) for row in result_df.collect()] == [
        ("1 < 2", "de"),
        ("never closed", "fr"),
        ("", None),
    ]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(model, make_pages):
    # Synthetic URLs.
    crawl = [("http://de.mixed.example/", GERMAN)] * 30 + [
        (f"http://{n}.mixed.example", ENGLISH) for n in range(40)
    ]
    crawl += [(f"http://{n}.verein.example", GERMAN) for n in range(12)]
    crawl += [(f"http://site{n}.example", ENGLISH) for n in range(20)]
    cases = [
        ("http://de.mixed.example/english", f"<html lang=de>{ENGLISH * 500}", "en"),
        ("https://user@DE.mixed.example:8080/", "<p>42</p>", "de"),
        ("http://new.mixed.example/", "", "en"),
        ("http://new.verein.example/", "", "de"),
        ("http://made-up-name.at/", None, "de"),
        ("http://unheard.example/", None, "en"),
        (None, "<html lang=de>", "de"),
        ("no address", "<html lang=tlh>", "und"),
        (None, "sch&ouml;ne M&auml;dchen", "de"),
    ]
    rows = [(None, *page) for page in crawl] + [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases)
    ]
    predictions = identify_page_languages(make_pages(rows), model).collect()
    assert model.languages == ["de", "en"] and len(predictions) == len(rows)
    languages = {row.page_id: row.language for row in predictions}
    assert [languages[page_id] for page_id in range(len(cases))] == [
        language for _, _, language in cases
    ]


def test_host_prior_uses_other_pages_smoothed_towards_crawl_prior(model, make_pages):
    rows = [
        (1, "http://a.example", GERMAN * 9),
        (2, "http://a.example", GERMAN * 9),
        (3, "http://a.example", ""),
    ]
    empty_page = (
        identify_page_languages(make_pages(rows), model, smoothing=2)
        .filter("page_id = 3")
        .first()
    )
    crawl_prior = (2 + 1) / (2 + 2)
    assert (empty_page.language, empty_page.confidence) == (
        "de",
        pytest.approx((2 + 2 * crawl_prior) / (2 + 2)),
    )


def test_posteriors_match_per_page_bayes_rule(model, make_pages):
    def normalise(vector):
        return vector / vector.sum() if vector.any() else vector

    def compute_likelihood(text):
        ngrams = hash_ngrams(text)
        counts_by_language = [
            Counter(hash_ngrams(sample)) for sample in (GERMAN, ENGLISH)
        ]
        log_likelihoods = [
            sum(
                np.log(0.95 * counts[ngram] / counts.total() + 0.05 / NUM_HASH_BUCKETS)
                for ngram in ngrams
            )
            for counts in counts_by_language
        ]
        return (
            normalise(np.exp(np.array(log_likelihoods) / len(ngrams) ** 0.5))
            if text
            else np.zeros(2)
        )

    def compute_distribution(node):
        """Return the language distribution of a page, host or domain, identified by its path from the domain suffix."""
        children = {
            path[: len(node) + 1]
            for path in text_likelihoods
            if path[: len(node)] == node
        }
        return (
            text_likelihoods[node]
            if node in text_likelihoods
            else normalise(sum(map(compute_distribution, children)))
        )

    rng = random.Random(11)
    words = [*ENGLISH.split(), *GERMAN.split(), *[""] * 9]
    paths = [
        (rng.choice(["at", "example"]), rng.choice("abc"), rng.choice("xyz"), n)
        for n in range(80)
    ]
    pages = {
        path: (rng.choice(words), rng.choice(["de", "en", "en", ""])) for path in paths
    }
    text_likelihoods = {
        path: compute_likelihood(text) for path, (text, _) in pages.items()
    }
    crawl_prior = normalise(sum(text_likelihoods.values()) + 2)
    declared_counts = {"de": 4 * np.array([0.9, 0.1]), "en": 4 * np.array([0.1, 0.9])}
    declared_counts = {
        language: sum(
            (text_likelihoods[p] for p in paths if pages[p][1] == language),
            pseudocounts,
        )
        for language, pseudocounts in declared_counts.items()
    }
    rows = [
        (
            page_id,
            f"http://{host}.{domain}.{suffix}/",
            "<html lang={1}>{0}".format(*pages[suffix, domain, host, page_id]),
        )
        for suffix, domain, host, page_id in paths
    ]
    for path, row in zip(
        paths,
        identify_page_languages(make_pages(rows), model).sort("page_id").collect(),
        strict=True,
    ):
        prior = (
            0.8 * np.array([1, 0]) + 0.2 * crawl_prior
            if path[0] == "at"
            else crawl_prior
        )
        for depth in (1, 2, 3):
            siblings = {
                other[: depth + 1] for other in paths if other[:depth] == path[:depth]
            } - {path[: depth + 1]}
            prior = normalise(sum(map(compute_distribution, siblings), 4 * prior))
        text, declared = pages[path]
        declared_likelihood = (
            declared_counts[declared] / sum(declared_counts.values()) if declared else 1
        )
        posterior = normalise(
            prior * (text_likelihoods[path] if text else 1) * declared_likelihood
        )
        assert row.language == model.languages[posterior.argmax()]
        assert row.confidence == pytest.approx(posterior.max(), abs=1e-5)


def test_ties_resolve_to_first_language_and_max_languages_is_enforced(make_table):
    same_text_df = make_table(
        [(1, ENGLISH, "sco"), (2, ENGLISH, "en")], texts=("text", "lang")
    )
    result_df = identify_document_languages(
        same_text_df, fit_language_model(same_text_df, max_languages=2)
    )
    assert collect_row_counts(result_df, "language", "confidence") == {("en", 0.5): 2}
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(same_text_df, max_languages=1)


def test_returns_prediction_for_every_edge_case_row(model, odd_documents, no_documents):
    predictions = identify_document_languages(odd_documents, model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {
        (row.doc_id, row.confidence) for row in predictions if row.language == "und"
    } == {(1, None), (2, None), (3, None)}
    assert identify_document_languages(no_documents, model).count() == 0


def test_model_fitted_on_empty_input_predicts_undetermined(make_table, odd_documents):
    model = fit_language_model(make_table([], texts=("text", "lang")))
    assert collect_row_counts(
        identify_document_languages(odd_documents, model), "language", "confidence"
    ) == {("und", None): len(EDGE_CASE_ROWS)}
