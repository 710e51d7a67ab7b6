"""Finding benchmark questions in a corpus, even when their numbers, names or units were changed.

Every text is read in two views: its lower-cased words, and its template, in which numbers, names and units are
typed placeholders, however many words they have. Windows of both views are hash-joined to those of the benchmark.
Template windows that overlap form a chain, which counts only if its slots are consistent from end to end: the
document repeats a value exactly where the question repeats one (Baker 1993).
All of this is SQL. The benchmark's windows are broadcast, so only matches are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.frames import aggregate, union_all
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.text import literals
from panelwright.llm.corpus import (
    ROW_KEY,
    TEXT_HASH_EXPR,
    left_join_on_row_key,
    exclude_by_row_key,
)
from panelwright.session import checkpoint_reliably

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, money and share. Those of the first list also count with a plural s.
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram
    kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week
    month year cent dollar euro rupee peso degree""".split()
UNIT_SYMBOLS = """mm cm m km inch inches foot feet ft mph mg g kg oz lb lbs ml l sec min hr hrs yen $ € £ ¥ percent
    %""".split()
# Words that are no names, though they are often capitalised at the start of a sentence.
SENTENCE_OPENERS = """a after all an and as at before but by calculate compute did do does each every find for from
    given he her his how i if in is it its let now of on she so suppose that the their then there these they this to we
    what when where which while who why with you""".split()

_CJK_RANGES = r"぀-ヿ一-鿿"
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]"
_UNITS = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
_NAME_STOPWORDS = [
    word for word in (*NUMBER_WORDS, *_UNITS, *SENTENCE_OPENERS) if word.isalpha()
]


def _build_word_alternation(words: Iterable[str]) -> str:
    """A pattern for any of these whole words in any case. Grouping them by initial spares most comparisons."""
    groups = groupby(sorted(words), key=lambda word: word[0])
    choices = (
        f"{initial}(?:{'|'.join(word[1:] for word in alike)})"
        for initial, alike in groups
    )
    return f"(?i:{'|'.join(choices)})(?!{_LETTER_PATTERN})"


_NUMBER_PATTERN = rf"(?:\p{{Nd}}+(?:[.,]\p{{Nd}}+){{0,6}}|{_build_word_alternation(NUMBER_WORDS)})(?:[ \n-]{_build_word_alternation(NUMBER_WORDS)}){{0,7}}"
_NAME_WORD_PATTERN = (
    rf"(?=\p{{Lu}})(?!{_build_word_alternation(_NAME_STOPWORDS)}){_LETTER_PATTERN}++"
)
# A number or name of one or several words, any other word, a single kana or Chinese character, or a sign.
_TOKEN_PATTERN = rf"(?=\S)(?:{_NUMBER_PATTERN}|{_NAME_WORD_PATTERN}(?:[ \n-]{_NAME_WORD_PATTERN}){{0,7}}|{_LETTER_PATTERN}+|[{_CJK_RANGES}\p{{Sc}}%])"
_PLACEHOLDER_EXPR = f"""CASE
    WHEN (term >= '0' AND term < ':') OR substring_index(term, ' ', 1) IN ({literals(NUMBER_WORDS)}) THEN '<number>'
    WHEN term IN ({literals(_UNITS)}) THEN '<unit>'
    WHEN token <> term AND term NOT IN ({literals(SENTENCE_OPENERS)}) THEN '<name>'
    ELSE term END"""
# A window is hashed only where its first words, at most this many, open a window of the benchmark.
_ANCHOR_WORDS = 3
_WINDOW_KEY_EXPR = "xxhash64(templated, width, slice(view, start, width)) AS key"
_MATCH_KINDS = ("verbatim", "reparameterised", "inconsistent", "short")


@dataclass(frozen=True)
class MatchConfig:
    """How much of a benchmark item makes a match.

    A window has ``window_words`` words, and a shorter item is matched whole. One of fewer than ``short_words`` is
    matched word for word only, and counted apart. If it has fewer than ``telling_words``, such as a bare "Yes", it is
    still counted but condemns no document. A template window needs ``min_fixed_share`` of words that are no
    placeholders. One broadcast holds about ``windows_per_pass`` windows; a larger benchmark takes several passes.
    """

    window_words: int = 10
    short_words: int = 5
    telling_words: int = 3
    min_fixed_share: float = 0.5
    windows_per_pass: int = 4_000_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Say of every document whether it is ``contaminated`` by the ``benchmark`` (``item_id``, ``text``).

    It is if any window is ``verbatim``, but for case and punctuation, or ``reparameterised``, or if it quotes a
    ``short`` item. Windows of a chain whose slots are ``inconsistent`` are only counted. In ``item_ids``, a window
    that several items share stands for the first of them. Null and empty texts are clean, items without words match
    nothing, and rows equal in both id and text are reported once, with their number in ``repeats``.
    """
    rows = aggregate(documents, ["doc_id", TEXT_HASH_EXPR], "count(*) AS repeats")
    return left_join_on_row_key(
        rows, _aggregate_document_matches(documents, benchmark, matching)
    ).selectExpr(
        "doc_id",
        "coalesce(contaminated, false) AS contaminated",
        *(f"coalesce(n_{kind}, 0) AS n_{kind}" for kind in _MATCH_KINDS),
        "coalesce(item_ids, array()) AS item_ids",
        "repeats",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that :func:`find_contamination` finds clean, repeats included, with all their columns."""
    return exclude_by_row_key(
        documents,
        _aggregate_document_matches(documents, benchmark, matching).filter(
            "contaminated"
        ),
    )


def with_template(texts: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, and of each ``text`` its ``words``, its ``template`` and the ``terms`` behind that."""
    tokens = texts.selectExpr(
        *keep,
        f"regexp_extract_all(coalesce(text, ''), r'{_TOKEN_PATTERN}', 0) AS tokens",
    )
    lowered = r"replace(replace(lower(array_join(tokens, '\t')), '-', ' '), '\n', ' ') AS lowered"
    return tokens.selectExpr(
        "*", lowered, r"IF(lowered = '', array(), split(lowered, '\t')) AS terms"
    ).selectExpr(
        "* EXCEPT (tokens, lowered)",
        r"IF(contains(lowered, ' '), split(replace(lowered, ' ', '\t'), '\t'), terms) AS words",
        f"zip_with(tokens, terms, (token, term) -> {_PLACEHOLDER_EXPR}) AS template",
    )


def _aggregate_document_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """One row per document in which any window matches."""
    matches = _find_window_matches(documents, benchmark, matching)
    kind = f"IF(width < {min(matching.short_words, matching.window_words)}, 'short', 'verbatim') AS kind"
    quoted = (
        matches.filter("NOT templated")
        .selectExpr(*ROW_KEY, "start", "width", kind, "item_id")
        .distinct()
    )
    condemns = f"kind <> 'inconsistent' AND (kind <> 'short' OR width >= {matching.telling_words})"
    return aggregate(
        quoted.unionByName(
            _classify_template_matches(matches.filter("templated").distinct())
        ),
        ROW_KEY,
        f"bool_or({condemns}) AS contaminated",
        *(f"count_if(kind = '{kind}') AS n_{kind}" for kind in _MATCH_KINDS),
        "sort_array(collect_set(item_id)) AS item_ids",
    )


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Each document window that the benchmark has too, once for every way in which items repeat values in it."""
    probe = "concat('struct(', templated, ' AS templated, ', anchor_words, ' AS anchor_words)')"
    index = CountedCheckpoint(
        _build_benchmark_windows(benchmark, matching),
        probes=f"array_join(collect_set({probe}), ', ')",
    )
    probes = f"inline(array({index.counts['probes'] or 'struct(false AS templated, 1 AS anchor_words)'}))"
    places = _explode_window_starts(
        with_template(documents, "doc_id", TEXT_HASH_EXPR).selectExpr("*", probes),
        "anchor_words",
    )
    passes = max(math.ceil(index.counts["rows"] / matching.windows_per_pass), 1)

    def matches_in_pass(number: int) -> DataFrame:
        share = index.rows.filter(f"pmod(wording, {passes}) = {number}")
        anchors = aggregate(share, ["anchor"], "collect_set(width) AS widths")
        # Wording that many items share is one row, so matches do not multiply with the items.
        windows = aggregate(share, ["key", "echoes"], "min(item_id) AS item_id")
        wordings = (
            share.filter("templated")
            .selectExpr("wording", "true AS is_quoted")
            .distinct()
        )
        opened = places.join(F.broadcast(anchors), "anchor").selectExpr(
            "*", "explode(widths) AS width"
        )
        found = _with_template_slots(
            opened.selectExpr("*", _WINDOW_KEY_EXPR).join(F.broadcast(windows), "key")
        )
        found = found.join(F.broadcast(wordings), "wording", "left")
        return checkpoint_reliably(
            found.select(
                *ROW_KEY,
                "templated",
                "start",
                "width",
                "slots",
                "echoes",
                "is_quoted",
                "item_id",
            )
        )

    return union_all(map(matches_in_pass, range(passes)))


def _classify_template_matches(matches: DataFrame) -> DataFrame:
    """The ``kind`` of each template window whose values are not an item's own.

    One renaming turns a chain's values into the item's exactly if, at every slot, the same value was last seen equally
    far back in both, or in neither within the chain. No group here is larger than one document's matches.
    """
    line = f"{', '.join(ROW_KEY)}, width"
    window = [*ROW_KEY, "width", "chain", "start"]
    before = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    overlaps = f"max(start) OVER (PARTITION BY {line} ORDER BY start {before}) + width > start AS overlaps"
    chain = f"max(IF(overlaps, NULL, start)) OVER (PARTITION BY {line} ORDER BY start) AS chain"
    slots = (
        matches.selectExpr("*", overlaps)
        .selectExpr("*", chain)
        .selectExpr("*", "posexplode(slots) AS (n, slot)")
    )
    placed = slots.filter("slot.term <> slot.phrase").selectExpr(
        "*", "start + n AS place", "echoes[n] AS echo"
    )
    seen = f"max(place) OVER (PARTITION BY {line}, chain, slot.term ORDER BY place {before})"
    checked = placed.selectExpr(
        "*",
        f"{seen} <=> IF(echo > 0 AND place - echo >= chain, place - echo, NULL) AS fits",
    )
    readings = aggregate(
        checked, [*window, "echoes", "item_id", "is_quoted"], "bool_and(fits) AS fits"
    )
    windows = aggregate(
        readings,
        window,
        "bool_or(fits) AS fits",
        "bool_or(is_quoted) AS is_quoted",
        "min(IF(fits, item_id, NULL)) AS item_id",
    )
    judged = windows.selectExpr(
        "*", f"bool_and(fits) OVER (PARTITION BY {line}, chain) AS is_consistent"
    )
    return judged.filter("is_quoted IS NULL").selectExpr(
        *ROW_KEY,
        "start",
        "width",
        "IF(is_consistent, 'reparameterised', 'inconsistent') AS kind",
        "IF(is_consistent, item_id, NULL) AS item_id",
    )


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """The windows of all items. ``echoes`` tells of each slot how far back the item last had its value, or 0."""
    echo = "IF(term = template[n], 0, int(array_position(reverse(slice(terms, 1, n)), term)))"
    items = with_template(benchmark, "item_id").selectExpr(
        "*", f"transform(terms, (term, n) -> {echo}) AS distances"
    )
    views = items.selectExpr(
        "*", "explode(array(false, true)) AS templated"
    ).selectExpr(
        "*",
        f"least(size(IF(templated, template, words)), {matching.window_words}) AS width",
        f"least(width, {_ANCHOR_WORDS}) AS anchor_words",
    )
    shortest = f"IF(templated, {min(matching.short_words, matching.window_words)}, 1)"
    windows = _with_template_slots(
        _explode_window_starts(
            views.filter(f"width >= {shortest}"), "width"
        ).selectExpr("*", _WINDOW_KEY_EXPR)
    )
    placeholders = "size(filter(slots, slot -> slot.term <> slot.phrase))"
    telling = windows.filter(
        f"NOT templated OR {placeholders} BETWEEN 1 AND width * {1 - matching.min_fixed_share}"
    )
    echoes = "IF(templated, slice(distances, start, width), NULL) AS echoes"
    return telling.selectExpr(
        "templated",
        "anchor_words",
        "anchor",
        "width",
        "key",
        "wording",
        echoes,
        "item_id",
    )


def _explode_window_starts(views: DataFrame, room: str) -> DataFrame:
    """One row per ``start`` in a view that has ``room`` words left, with the hash of its first ones as ``anchor``."""
    chosen = views.selectExpr(
        "* EXCEPT (words, template)", "IF(templated, template, words) AS view"
    )
    starts = f"explode(IF(size(view) >= {room}, sequence(1, size(view) - {room} + 1), array())) AS start"
    opening = ", ".join(
        f"IF(anchor_words > {n}, get(view, start - 1 + {n}), NULL)"
        for n in range(_ANCHOR_WORDS)
    )
    return chosen.selectExpr("*", starts).selectExpr(
        "*", f"xxhash64(templated, {opening}) AS anchor"
    )


def _with_template_slots(windows: DataFrame) -> DataFrame:
    """Add the hash of a window's very ``wording`` and, in a template, each ``term`` beside its ``phrase`` word."""
    cut = (
        "IF(templated, slice(terms, start, width), NULL) AS term",
        "slice(view, start, width) AS phrase",
    )
    return windows.selectExpr("*", *cut).selectExpr(
        "* EXCEPT (terms, view)",
        "arrays_zip(term, phrase) AS slots",
        "xxhash64(key, term) AS wording",
    )
