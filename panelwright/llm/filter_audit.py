"""What each of several document filters removes, in every order, and how much of the loss each is to blame for.

One pass reduces the corpus to counts per pattern of failed filters. The documents that a coalition of filters removes
are its worth in a cooperative game. A step of an order is then the difference between two coalitions, and a filter's
Shapley value is what the game's potential (Hart and Mas-Colell 1989) loses without it. All of this is SQL.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import with_salted_aggregate
from panelwright.functions.text import literal
from panelwright.llm.corpus import TEXT_EXPR
from panelwright.session import checkpoint_reliably

# The one condition that looks beyond its row: a smaller id has the identical text, whether or not that row stays.
IS_DUPLICATE = "is_copy"
# When a document fails each filter, as SQL over its ``text`` and the array of its ``words``.
DEFAULT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": IS_DUPLICATE,
}
# Seven filters have 35,280 steps in each part.
MAX_FILTERS = 7

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
# The three games that are played at once: over all documents, the good ones and the toxic ones.
_SHAPLEY_METRICS = ("documents", "good", "toxic")


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = DEFAULT_FILTERS,
    part: str = "lang",
) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, zeros included. ``filters`` are named by one letter each.

    The step's filter has ``removed`` so many documents there, ``good_lost`` and ``toxic_lost`` among them, and leaves
    ``kept``. Of the others that fail it, ``redundant`` went earlier. ``unique_fails`` fail no other filter.
    ``shapley`` is its ``removed`` summed over all orders: the Shapley value times their number.

    A null text is empty and a null part is the empty string. Every row counts, repeated or not. Rows of one id are
    no copies of each other, and a null id is larger than any other. A document is good or toxic if any of its rows in
    ``labels`` has a ``quality`` or ``toxic`` of 1. An empty table has no parts and gives no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one letter.")
    patterns = count_failure_patterns(documents, labels, list(filters.values()), part)
    games = with_potentials(
        compute_coalition_values(patterns, len(filters)), len(filters)
    )
    everyone = 2 ** len(filters) - 1

    def gain(game: str, before: str = "earlier") -> str:
        return f"{game}[{before} + own] - {game}[{before}]"

    return games.selectExpr(
        "*", f"inline({_filter_steps_expr(list(filters))})"
    ).selectExpr(
        "part",
        "filter_order",
        "step",
        "total - documents[earlier + own] AS kept",
        f"{gain('documents')} AS removed",
        f"documents[own] - ({gain('documents')}) AS redundant",
        f"{gain('documents', f'{everyone} - own')} AS unique_fails",
        f"{gain('good')} AS good_lost",
        f"{gain('toxic')} AS toxic_lost",
        f"{gain('potential', f'{everyone} - own')} AS shapley",
    )


def count_failure_patterns(
    documents: DataFrame, labels: DataFrame, conditions: Sequence[str], part: str
) -> DataFrame:
    """How many ``documents``, ``good`` and ``toxic`` ones each ``part`` has per bit mask of ``failed`` conditions.

    A condition that is null is not met. Only ids and digests are shuffled, and a large group of copies is salted.
    """
    bits = {2**n: condition for n, condition in enumerate(conditions)}
    copy_bits = sum(bit for bit, condition in bits.items() if condition == IS_DUPLICATE)
    own_bits = " + ".join(
        [
            "0",
            *(
                f"IF({test}, {bit}, 0)"
                for bit, test in bits.items()
                if test != IS_DUPLICATE
            ),
        ]
    )
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce(string({part}), '') AS part",
        f"{TEXT_EXPR} AS text",
    )
    # As a generator, the text is split once however many conditions read its words.
    judged = texts.selectExpr(
        "*", f"explode(array(regexp_extract_all(text, {_WORD_PATTERN}, 0))) AS words"
    ).selectExpr(
        "doc_id", "part", f"{own_bits} AS failed", "unhex(sha2(text, 256)) AS digest"
    )
    dated = with_salted_aggregate(
        checkpoint_reliably(judged),
        ["digest"],
        "first_id",
        "min(doc_id)",
        "min",
        spread_by="doc_id",
    )
    marks = aggregate(
        labels,
        ["bigint(doc_id) AS doc_id"],
        "bool_or(quality = 1) AS is_good",
        "bool_or(toxic = 1) AS is_toxic",
    )
    return aggregate(
        dated.join(marks, "doc_id", "left"),
        ["part", f"failed + IF(doc_id <=> first_id, 0, {copy_bits}) AS failed"],
        "count(*) AS documents",
        "count_if(is_good) AS good",
        "count_if(is_toxic) AS toxic",
    )


def compute_coalition_values(patterns: DataFrame, players: int) -> DataFrame:
    """Each part's ``total``, and per game an array of what every coalition removes, indexed by its bit mask."""
    # A part has at most one pattern per coalition, which bounds its list.
    listed = f"collect_list(struct(failed, {', '.join(_SHAPLEY_METRICS)})) AS patterns"
    worths = (
        f"""transform(sequence(0, {2**players - 1}), coalition ->
            reduce(patterns, 0L, (worth, one) -> worth + IF(one.failed & coalition > 0, one.{game}, 0))) AS {game}"""
        for game in _SHAPLEY_METRICS
    )
    return aggregate(patterns, ["part"], "sum(documents) AS total", listed).selectExpr(
        "part", "total", *worths
    )


def with_potentials(games: DataFrame, players: int) -> DataFrame:
    """Add the array of every coalition's ``potential``, times the number of orders so that it is a whole number.

    A coalition's potential is its worth plus the potentials without each member, over the number of members.
    Those coalitions have smaller bit masks, so the array can be built from the front.
    """
    members = f"filter(array({', '.join(str(2**n) for n in range(players))}), member -> coalition & member > 0)"
    without_each = (
        f"reduce({members}, 0L, (summed, member) -> summed + known[coalition - member])"
    )
    own = f"({math.factorial(players)} * documents[coalition] + {without_each}) div bit_count(coalition)"
    start = "CAST(array(0) AS array<bigint>)"
    return games.selectExpr(
        "*",
        f"reduce(sequence(1, {2**players - 1}), {start}, (known, coalition) -> known || array({own})) AS potential",
    )


def _filter_steps_expr(letters: Sequence[str]) -> str:
    """An array of every step of every order, with its ``own`` filter's bit and those of the ``earlier`` ones."""
    bits = {letter: 2**n for n, letter in enumerate(letters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": n + 1,
            "own": bits[letter],
            "earlier": sum(map(bits.get, order[:n])),
        }
        for order in permutations(letters)
        for n, letter in enumerate(order)
    ]
    kind = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return f"from_json({literal(json.dumps(steps))}, '{kind}')"
