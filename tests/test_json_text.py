"""Tests that single-pass and per-element JSON parsing agree on synthetic bodies, including malformed ones."""

import random

from panelwright.sources.json_text import BODY_ELEMENTS
from panelwright.sources.records import Field, parse_json_structs, json_entries_expr
from tests.compare import collect_sorted_rows
from tests.samples import make_df

FIELDS = [Field("a"), Field("b")]
SCALAR_VALUES = [
    "1",
    "-0.0",
    "1.10",
    "1e3",
    "12345678901234567890123",
    "true",
    "null",
    '""',
    '"x"',
    '"[1]"',
    '"é\\n\\""',
]
NESTED_VALUES = ['{"a":2}', "[]", '[1,"[2]"]', '"{\\"a\\":1}"', '"\\u007b}"']
CORRUPTION_FRAGMENTS = ["", "]", "],[", '"', "\\x", "\t", "{", ",", "NaN", "'"]


def _generate_body(rng):
    def generate_member():
        return f'"{rng.choice("abAc")}":{rng.choice(SCALAR_VALUES + NESTED_VALUES)}'

    def generate_element():
        if rng.random() < 0.1:
            return rng.choice(SCALAR_VALUES + NESTED_VALUES)
        return f"{{{','.join(generate_member() for _ in range(rng.randrange(4)))}}}"

    body = f"[{', '.join(generate_element() for _ in range(rng.randrange(5)))}]"
    offset = rng.randrange(len(body) + 1)
    return rng.choice(
        [
            body,
            body,
            body[:offset],
            body[:offset] + rng.choice(CORRUPTION_FRAGMENTS) + body[offset:],
        ]
    )


def test_parsers_agree_on_valid_mixed_and_malformed_bodies(spark):
    rng = random.Random(7)
    bodies = make_df(
        spark, "body string", [(None,), *((_generate_body(rng),) for _ in range(5000))]
    )
    parsed = bodies.repartition(4).selectExpr(
        "body",
        f"{json_entries_expr(FIELDS)} AS at_once",
        f"{parse_json_structs(BODY_ELEMENTS, FIELDS)} AS one_by_one",
    )
    rows = parsed.collect()
    assert [row for row in rows if row.at_once != row.one_by_one] == []
    assert 1000 < sum(row.at_once is None for row in rows) < 4000


def test_handles_duplicate_keys_non_object_elements_and_trailing_text(spark):
    expected = {
        '[{"a":1,"a":2},{"A":3}]': "[1, null]",
        '[{"a":1},7,"{}",{"a":"[2]"}]': "[1, null, null, [2]]",
        '[{"a":1}],[{"seal":0}]]': "failed",
        '[{"a":1}] more': "failed",
    }
    bodies = make_df(spark, "body string", zip(expected))
    assert (
        dict(
            collect_sorted_rows(
                bodies,
                "body",
                f"coalesce(string({json_entries_expr(FIELDS)}.a), 'failed') AS a",
            )
        )
        == expected
    )
