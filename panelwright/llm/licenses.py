"""License detection by canonical text digest.

Text is canonicalised following the SPDX matching guidelines: it is lowercased, punctuation, whitespace, list
markers, copyright statements and the holder's name are removed, and equivalent spellings are normalised, regardless
of line wrapping. The SHA-256 of the full text is then hash-joined to the digests of known licenses. Paragraph and
line digests are joined too, to detect notices within longer texts. When a line starts with the prefix of a long
license, the passage of that license's length is also looked up, to detect multi-paragraph headers in source files.
Matching is exact after canonicalisation: a single different word prevents a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.frames import aggregate, create_literal_df
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.text import literals
from panelwright.llm.corpus import ROW_KEY, TEXT_HASH_EXPR, left_join_on_row_key
from panelwright.llm.known_licenses import LONG_LICENSES, iter_license_texts
from panelwright.session import checkpoint_reliably

# In canonical characters: the prefix length for finding passages, and the minimum license length for passage matching.
PREFIX_LENGTH = 24
PASSAGE_SIZE = 120

# Maps words that are equivalent in license text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_DECORATION_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]{1,200}+"
# The word after "copyright" distinguishes license prose from a copyright statement.
_PROSE_AFTER_COPYRIGHT = (
    r"notice|holder|owner|law|licen[cs]e|interest|and\b|or\b|on\b|in\b|for\b|to\b|is\b"
)
# A copyright statement contains no license-term keywords and ends where the license text begins.
_LICENSE_TERM_KEYWORDS = (
    "not|no|only|must|shall|use|used|except|without|prohibited|forbidden|terms|version"
)
_LICENSE_START_PATTERN = (
    r"permission|everyone is permitted|redistribution|spdx|licen[cs]e:|comes with|contributor\(s\)"
    r"|this (?:program|library|software|work|project|file|code|source)\b"
    r"|(?:licen[cs]ed|released|distributed|available) under"
).replace(" ", _SEPARATOR_PATTERN)
_COPYRIGHT_PATTERN = rf"(?:copyright\b(?!{_SEPARATOR_PATTERN}(?:{_PROSE_AFTER_COPYRIGHT}))|©|\(c\)(?=\s*(?:\d{{4}}|copyright)))"
_NAME_WORD_PATTERN = rf"(?!(?:{_LICENSE_TERM_KEYWORDS})\b)[\p{{L}}\p{{N}}]++"
_COPYRIGHT_BEFORE_LICENSE_PATTERN = rf"{_COPYRIGHT_PATTERN}(?:{_SEPARATOR_PATTERN})?(?:{_NAME_WORD_PATTERN}{_SEPARATOR_PATTERN}){{0,40}}?(?={_LICENSE_START_PATTERN})"
# Other statements start the text, or start a line and include a symbol or year. They end with the sentence or line.
_COPYRIGHT_LINE_PATTERN = (
    rf"(?md)(?:\A{_DECORATION_PATTERN}|^{_DECORATION_PATTERN}(?!copyright(?!\h*[(©\d\[<]))){_COPYRIGHT_PATTERN}"
    rf"[^\n]*?(?:(?<=\w\w)(?<!inc|ltd|corp|\bco)\.(?=\h)|$)(?:{_SEPARATOR_PATTERN}all rights reserved\.?)?"
)
_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)](?!\S)"
_LIST_MARKER_PATTERN = (
    rf"(?<!\S)(?={_MARKER_PATTERN})(?<!version\W{{1,30}}){_MARKER_PATTERN}"
)
# The three places where the BSD licenses name the copyright holder.
_COPYRIGHT_HOLDER_PATTERN = "|".join(
    rf"({before} )(?:[\p{{L}}\p{{N}}]++ ){{1,15}}?(?={after}\b)".replace(
        " ", _SEPARATOR_PATTERN
    )
    for before, after in (
        ("neither the name of", "nor"),
        ("provided by", "as is"),
        ("no event shall", "be liable"),
    )
)


def build_digest_catalogue(texts: DataFrame) -> DataFrame:
    """Return the ``digest``, ``license_id``, canonical prefix (``opening``) and ``size`` of each known ``text``.

    Texts with no words or a null id are dropped. Rows are deduplicated by digest, keeping the smallest id.
    """
    canonical_df = _normalise_lines(texts, "license_id").selectExpr(
        "license_id", "array_join(lines, '') AS wording"
    )
    group_exprs = [
        "sha2(wording, 256) AS digest",
        f"left(wording, {PREFIX_LENGTH}) AS opening",
        "length(wording) AS size",
    ]
    catalogue_df = aggregate(canonical_df, group_exprs, "min(license_id) AS license_id")
    return catalogue_df.filter("license_id IS NOT NULL AND digest <> sha2('', 256)")


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build the digest catalogue of common licenses: full texts, file headers and one-sentence notices."""
    entries = map(str.split, LONG_LICENSES.strip().splitlines())
    precomputed_df = create_literal_df(
        spark, entries, "license_id", "size", "opening", "digest"
    )
    computed_df = build_digest_catalogue(
        create_literal_df(spark, iter_license_texts(), "license_id", "text")
    )
    return computed_df.unionByName(
        precomputed_df.selectExpr("* EXCEPT (size)", "int(size) AS size")
    )


def read_license_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read license texts from a directory with one file per license, named by id, such as the SPDX license list."""
    files_df = spark.read.text(directory, wholetext=True)
    return files_df.selectExpr(
        r"regexp_replace(_metadata.file_name, r'\.txt$', '') AS license_id",
        "value AS text",
    )


def scan_licenses(
    documents: DataFrame, known_texts: DataFrame | None = None
) -> DataFrame:
    """Match each document against ``known_texts`` (``license_id``, ``text``), defaulting to the built-in licenses.

    The result has the ``licenses`` found in the full text, a passage, a paragraph or a line, the
    ``whole_text_license`` if the entire document is a license, and its ``canonical_sha256``. Null and empty
    texts match no license. Rows are deduplicated by id and text, with the row count in ``repeats``.

    Only one digest per document and the matches are shuffled, unless the catalogue or the list of candidate
    passages is too large to broadcast.
    """
    catalogue_df = (
        build_default_catalogue(documents.sparkSession)
        if known_texts is None
        else build_digest_catalogue(known_texts)
    )
    catalogue = CountedCheckpoint(catalogue_df)
    long_licenses_df = catalogue.rows.filter(f"size >= {PASSAGE_SIZE}")
    prefix_lookup_df = catalogue.broadcast_if_few(
        aggregate(long_licenses_df, ["opening"], "collect_set(size) AS sizes")
    )
    digest_lookup_df = catalogue.broadcast_if_few(
        catalogue.rows.select("digest", "license_id")
    )
    joined_df = (
        _compute_unit_digests(documents)
        .join(digest_lookup_df, "digest", "left")
        .join(prefix_lookup_df, "opening", "left")
    )
    matches_df = checkpoint_reliably(
        joined_df.filter("is_whole OR license_id IS NOT NULL OR sizes IS NOT NULL")
    )
    prefixes_df = matches_df.selectExpr(*ROW_KEY, "opening", "explode(sizes) AS size")
    summary_df = aggregate(
        matches_df.unionByName(
            _compute_passage_digests(documents, prefixes_df).join(
                digest_lookup_df, "digest"
            ),
            allowMissingColumns=True,
        ),
        ROW_KEY,
        "sort_array(collect_set(license_id)) AS licenses",
        "min(license_id) FILTER (WHERE is_whole) AS whole_text_license",
        "min(digest) FILTER (WHERE is_whole) AS canonical_sha256",
        "count_if(is_whole) AS repeats",
    )
    # Sample notices quoted within a full license text do not count as additional licenses.
    licenses_expr = "IF(whole_text_license IS NULL, licenses, array(whole_text_license)) AS licenses"
    return summary_df.selectExpr(
        "doc_id", licenses_expr, "whole_text_license", "canonical_sha256", "repeats"
    )


def _compute_unit_digests(documents: DataFrame) -> DataFrame:
    """Compute the ``digest`` and prefix (``opening``) of each full text and its distinct paragraphs and lines."""
    lines_df = _normalise_lines(documents, "doc_id", TEXT_HASH_EXPR)
    paragraphs_expr = (
        "split(array_join(transform(lines, line -> IF(line = '', ' ', line)), ''), ' ')"
    )
    segments_expr = f"array_remove(array_union(lines, {paragraphs_expr}), '')"
    units_df = lines_df.selectExpr(
        *ROW_KEY,
        f"posexplode(array_union(array(array_join(lines, '')), {segments_expr})) AS (n, unit)",
    )
    prefix_expr = f"left(unit, {PREFIX_LENGTH}) AS opening"
    return units_df.selectExpr(
        *ROW_KEY, "n = 0 AS is_whole", "sha2(unit, 256) AS digest", prefix_expr
    )


def _compute_passage_digests(documents: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each run of whole lines that starts with ``opening`` and has ``size`` characters.

    A run cannot extend past the next line with the same prefix, so the cost stays linear in the text length.
    Only documents with a matching prefix are canonicalised again.
    """
    candidates = aggregate(
        prefixes, ROW_KEY, "collect_set(struct(opening, size)) AS leads"
    )
    candidates = CountedCheckpoint(candidates, rows="coalesce(sum(size(leads)), 0)")
    texts_df = left_join_on_row_key(
        documents.selectExpr("doc_id", TEXT_HASH_EXPR, "text"),
        candidates.broadcast_if_few(candidates.rows),
    )
    candidate_lines_df = _normalise_lines(
        texts_df.filter("leads IS NOT NULL"), *ROW_KEY, "leads"
    ).selectExpr("*", "inline(leads)")
    split_pattern_expr = "concat(' (?=', array_join(split(opening, ''), ' *+'), ')')"
    segments_df = candidate_lines_df.selectExpr(
        "*", f"explode(split(array_join(lines, ' '), {split_pattern_expr})) AS onward"
    )
    passage_expr = (
        "regexp_extract(onward, concat('^(?: *+[^ ]){', size, '}+(?= |$)'), 0)"
    )
    return segments_df.selectExpr(
        *ROW_KEY, f"sha2(replace({passage_expr}, ' ', ''), 256) AS digest"
    )


def _normalise_lines(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and each line of ``text`` reduced to letters and digits in canonical spelling."""
    cleaned_expr = "replace(lower(coalesce(text, '')), '&', ' and ')"
    replacements = {
        _LIST_MARKER_PATTERN: "",
        _COPYRIGHT_BEFORE_LICENSE_PATTERN: r"\n",
        _COPYRIGHT_LINE_PATTERN: "",
        _COPYRIGHT_HOLDER_PATTERN: "$1$2$3",
    }
    for pattern, replacement in replacements.items():
        cleaned_expr = f"regexp_replace({cleaned_expr}, r'{pattern}', '{replacement}')"
    spelling_map_expr = f"map({literals(word for pair in EQUIVALENT_SPELLINGS.items() for word in pair)})"
    normalise_word_expr = f"word -> IF(word IN ({literals(EQUIVALENT_SPELLINGS)}), {spelling_map_expr}[word], word)"
    normalise_line_expr = rf"line -> array_join(transform(regexp_extract_all(line, r'[\p{{L}}\p{{N}}]+', 0), {normalise_word_expr}), '')"
    return texts.selectExpr(
        *passthrough_cols,
        rf"transform(split({cleaned_expr}, '\n'), {normalise_line_expr}) AS lines",
    )
