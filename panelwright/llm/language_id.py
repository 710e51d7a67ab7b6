"""Language identification that combines a page's text, markup and URL using Bayes' rule:

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | URL)

The last two factors are estimated from the crawl itself by aggregating the text-only likelihoods. The URL prior
is smoothed hierarchically, from crawl to suffix, domain and host. Each level uses a leave-one-out estimate: the
suffix's other domains, the domain's other hosts and the host's other pages get one vote each. This avoids double
counting and stops a single large host from dominating its suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import salted_left_join
from panelwright.functions.text import literal, literals
from panelwright.llm.language_model import LanguageModel
from panelwright.session import checkpoint_reliably

UNDETERMINED = "und"
# Country-code TLDs whose sites are mostly written in a single language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}
# Prior probability that a declared language or country TLD is correct, before observing the crawl.
_HINT_CONFIDENCE = 0.8

_NON_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_BOILERPLATE_PATTERN = r"(?is)<(nav|footer|aside)\b(?:[^<]++|<(?!/?\1\b))*+</\1\s*>"
_HTML_TAG_PATTERN = r"<[a-zA-Z/!?][^<>]*+>"
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["\x27]?\s*([a-z]{2,3})(?![a-z])"""
)
_META_LANG_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["\x27]?\s*([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# The registered domain: two labels, or three under second-level suffixes such as co.uk.
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?(?:\.[^.]++)?$"
)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the visible ``text`` and ``declared`` language from ``html``, keeping ``page_id`` and ``url``.

    Menus, sidebars and footers are stripped from the text because sites rarely translate them with the page.
    """
    html_expr = "coalesce(html, '')"
    text_expr = html_expr
    for pattern in (_NON_CONTENT_PATTERN, _BOILERPLATE_PATTERN, _HTML_TAG_PATTERN):
        text_expr = f"regexp_replace({text_expr}, r'{pattern}', ' ')"
    lang_exprs = (
        f"nullif(regexp_extract({html_expr}, r'{lang_pattern}', 1), '')"
        for lang_pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return pages.selectExpr(
        "page_id",
        "url",
        f"{text_expr} AS text",
        f"coalesce({', '.join(lang_exprs)}) AS declared",
    )


def identify_page_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 4.0
) -> DataFrame:
    """Run :func:`identify_languages` on raw web pages."""
    return identify_languages(extract_page_features(pages), model, "page_id", smoothing)


def identify_document_languages(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """Run :func:`identify_languages` on plain text, using the corpus language distribution as the only prior."""
    features = documents.selectExpr(
        "doc_id", "text", "string(NULL) AS url", "string(NULL) AS declared"
    )
    return identify_languages(features, model, "doc_id")


def identify_languages(
    features: DataFrame, model: LanguageModel, key: str, smoothing: float = 4.0
) -> DataFrame:
    """Predict each row's ``language`` and ``confidence`` from its ``text``, ``url`` and ``declared`` columns.

    The result also includes ``host`` and the per-signal predictions ``text_language``, ``declared_language`` and
    ``prior_language``. Each level's prior contributes ``smoothing`` pseudo-counts to the next level.

    Signals that are null, unparseable or name a language missing from the model are ignored. If no signal remains,
    or the model has no languages, the language is "und" and the confidence is null. Ties are broken alphabetically.
    Rows are not deduplicated: each occurrence is returned and contributes to the priors. Text is never shuffled.
    """
    languages = model.languages or [UNDETERMINED]
    scored_df = features.select(
        key,
        F.expr("lower(declared) AS declared"),
        F.expr(
            f"regexp_extract(lower(coalesce(url, '')), r'{_HOST_PATTERN}', 1) AS host"
        ),
        model.likelihoods(features.sparkSession).alias("by_text"),
    )
    pages = checkpoint_reliably(
        scored_df.selectExpr(
            "*",
            f"regexp_extract(host, r'{_DOMAIN_PATTERN}', 0) AS domain",
            "substring_index(host, '.', -1) AS suffix",
        )
    )
    crawl_prior, declared_likelihoods = _compute_crawl_statistics(
        pages, languages, smoothing
    )
    ones = _vector_literal([1] * len(languages))
    priors_df = _with_url_prior(pages, key, languages, crawl_prior, smoothing)
    joint_expr = _multiply_elementwise(
        _multiply_elementwise(
            f"coalesce(by_text, {ones})",
            f"coalesce({declared_likelihoods}[declared], {ones})",
        ),
        "prior",
    )
    joint_df = priors_df.selectExpr("*", f"{joint_expr} AS joint")

    def argmax_language(vector: str) -> str:
        return f"get(array({literals(languages)}), int(array_position({vector}, array_max({vector}))) - 1)"

    has_evidence = (
        f"by_text IS NOT NULL OR host <> '' OR declared IN ({literals(languages)})"
    )
    is_known = has_evidence if model.languages else "false"
    return joint_df.selectExpr(
        key,
        f"IF({is_known}, {argmax_language('joint')}, '{UNDETERMINED}') AS language",
        f"IF({is_known}, array_max({_normalise_vector('joint')}), NULL) AS confidence",
        f"{argmax_language('by_text')} AS text_language",
        "declared AS declared_language",
        f"{argmax_language('prior')} AS prior_language",
        "nullif(host, '') AS host",
    )


def _compute_crawl_statistics(
    pages: DataFrame, languages: Sequence[str], smoothing: float
) -> tuple[np.ndarray, str]:
    """Return the crawl's language distribution and a SQL map of P(declared | true language), keyed by declared language.

    This captures biases such as templates that declare English regardless of the page's content. One row per model
    language is collected to the driver.
    """
    size = len(languages)
    declared_index_expr = (
        f"coalesce(array_position(array({literals(languages)}), declared), 0) AS claim"
    )
    votes = np.zeros((size + 1, size))
    for index, total in aggregate(
        pages.filter("by_text IS NOT NULL"),
        [declared_index_expr],
        _sum_vectors("by_text", size),
    ).collect():
        votes[index] = total
    language_counts = votes.sum(axis=0) + smoothing / size
    confusion_matrix = votes[1:] + smoothing * (
        _HINT_CONFIDENCE * np.eye(size) + (1 - _HINT_CONFIDENCE) / size
    )
    entries = (
        f"{literal(name)}, {_vector_literal(row)}"
        for name, row in zip(languages, confusion_matrix / confusion_matrix.sum(axis=0))
    )
    return language_counts / language_counts.sum(), f"map({', '.join(entries)})"


def _with_url_prior(
    pages: DataFrame,
    key: str,
    languages: Sequence[str],
    crawl_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Add each page's ``prior`` by rolling votes up from pages to suffixes, then propagating priors back down."""

    def aggregate_votes(
        df: DataFrame, group_keys: Sequence[str], vote: str
    ) -> DataFrame:
        totals = aggregate(
            df, group_keys, f"{_sum_vectors(vote, len(languages))} AS votes"
        )
        return totals.selectExpr("*", f"{_normalise_vector('votes')} AS vote")

    def smooth_prior(own_vote: str) -> str:
        other_votes = (
            f"zip_with(peers, {own_vote}, (peer, own) -> greatest(peer - own, 0))"
        )
        return _normalise_vector(
            f"zip_with({other_votes}, inherited, (n, share) -> n + {float(smoothing)!r}D * share)"
        )

    def join_parent_stats(
        child_df: DataFrame,
        parent_df: DataFrame,
        join_keys: Sequence[str],
        salt_key: str,
    ) -> DataFrame:
        parent_stats = parent_df.selectExpr(
            *join_keys, "votes AS peers", "prior AS inherited"
        )
        return salted_left_join(child_df, parent_stats, join_keys, salt_key)

    page_vote = f"coalesce(by_text, {_vector_literal([0] * len(languages))})"
    hosts = checkpoint_reliably(
        aggregate_votes(
            pages.filter("host <> ''"), ["suffix", "domain", "host"], page_vote
        )
    )
    domains = checkpoint_reliably(aggregate_votes(hosts, ["suffix", "domain"], "vote"))
    priors_df = aggregate_votes(domains, ["suffix"], "vote").selectExpr(
        "*", f"{_suffix_prior_expr(languages, crawl_prior)} AS prior"
    )
    for child_df, join_keys, salt_key in (
        (domains, ["suffix"], "domain"),
        (hosts, ["suffix", "domain"], "host"),
    ):
        priors_df = join_parent_stats(
            child_df, priors_df, join_keys, salt_key
        ).selectExpr(*child_df.columns, f"{smooth_prior('vote')} AS prior")
    prior_expr = (
        f"coalesce({smooth_prior(page_vote)}, {_vector_literal(crawl_prior)}) AS prior"
    )
    return join_parent_stats(pages, priors_df, ["host"], f"{key}, by_text").selectExpr(
        *pages.columns, prior_expr
    )


def _suffix_prior_expr(languages: Sequence[str], crawl_prior: np.ndarray) -> str:
    """Build SQL for a suffix's initial prior: weighted towards its country's language if known, else the crawl prior."""
    prior_expr = _vector_literal(crawl_prior)
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in COUNTRY_TLDS_BY_LANGUAGE:
            country_prior = _vector_literal(
                _HINT_CONFIDENCE * one_hot + (1 - _HINT_CONFIDENCE) * crawl_prior
            )
            prior_expr = f"IF(suffix IN ({literals(COUNTRY_TLDS_BY_LANGUAGE[language].split())}), {country_prior}, {prior_expr})"
    return prior_expr


def _vector_literal(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def _sum_vectors(vector: str, size: int) -> str:
    return f"array({', '.join(f'sum({vector}[{index}])' for index in range(size))})"


def _normalise_vector(vector: str) -> str:
    """Build SQL that divides ``vector`` by its sum. An all-zero vector is left unchanged."""
    finish_lambda = (
        f"total -> transform({vector}, part -> IF(total > 0, part / total, 0D))"
    )
    return f"aggregate({vector}, 0D, (total, part) -> total + part, {finish_lambda})"


def _multiply_elementwise(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (one, other) -> one * other)"
