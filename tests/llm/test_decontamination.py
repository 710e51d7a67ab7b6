import random
import re
from collections import Counter

import pytest

from panelwright.llm import queries
from panelwright.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    with_template,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    read_table_rows,
)

# Synthetic benchmark questions.
TRAIN_TRIP_TEMPLATE = "A train with {} on board covers {} {} in {} {} and then slowly returns to the station."
LOAN_TEMPLATE = "{} lends {} a pen and {} soon wants it"
APPLES_TEMPLATE = (
    "{} buys {} apples and gives {} apples to {}. How many apples does {} have?"
)
BENCHMARK_ITEMS = [
    (1, TRAIN_TRIP_TEMPLATE.format("Alice", 120, "km", 2, "hours")),
    (2, LOAN_TEMPLATE.format("Ann", "Bob", "Ann")),
    (3, "Which planet has the most moons?"),
    (4, "Too short here"),
    (5, None),
    (6, APPLES_TEMPLATE.format("Tom", 5, 2, "Anna", "Tom")),
    (None, "an item that has no id at all"),
]


@pytest.fixture
def benchmark(make_table):
    return make_table(BENCHMARK_ITEMS * 2, "item_id")


def test_numbers_names_and_units_become_typed_placeholders(make_table):
    row = with_template(
        make_table([(1, "If Émile pays $1,250.50 for twelve kg, 日本?")])
    ).first()
    assert row.words == [
        "if",
        "émile",
        "pays",
        "$",
        "1,250.50",
        "for",
        "twelve",
        "kg",
        "日",
        "本",
    ]
    assert row.template == [
        "if",
        "<name>",
        "pays",
        "<unit>",
        "<number>",
        "for",
        "<number>",
        "<unit>",
        "日",
        "本",
    ]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(windows_per_pass=10)])
def test_classifies_each_match_type(make_table, benchmark, matching):
    cases = {
        f"Quiz: {BENCHMARK_ITEMS[0][1]} Answer below.": ("verbatim", [1]),
        BENCHMARK_ITEMS[0][1].upper().replace(" ", ",\n"): ("verbatim", [1]),
        TRAIN_TRIP_TEMPLATE.format("Omar", 7.5, "miles", "forty", "minutes"): (
            "reparameterised",
            [1],
        ),
        LOAN_TEMPLATE.format("Kim", "Lee", "Kim"): ("reparameterised", [2]),
        LOAN_TEMPLATE.format("Kim", "Lee", "Lee"): ("inconsistent", []),
        LOAN_TEMPLATE.format("Kim", "Lee", "Max"): ("inconsistent", []),
        LOAN_TEMPLATE.format("Kim", "7", "Kim"): (None, []),
        f"{LONG_TEXT} which planet has the most moons": ("verbatim", [3]),
        "It is too short here.": ("short", [4]),
        APPLES_TEMPLATE.format(
            "Mary Ann", "twenty-five", "two hundred", "Jean-Luc", "Mary\nAnn"
        ): ("reparameterised", [6]),
        APPLES_TEMPLATE.format("Kim", 7, 3, "Lee", "Lee"): ("inconsistent", []),
        f"{APPLES_TEMPLATE.format('Kim', 7, 3, 'Lee', 'Kim')} {LOAN_TEMPLATE.format('Lee', 'Kim', 'Lee')}": (
            "reparameterised",
            [2, 6],
        ),
        "just an item that has no id at all": ("verbatim", []),
    }
    rows = (
        find_contamination(make_table(enumerate(cases)), benchmark, matching)
        .sort("doc_id")
        .collect()
    )
    for row, (expected_type, item_ids) in zip(rows, cases.values(), strict=True):
        match_types = [
            name
            for name in ("verbatim", "reparameterised", "inconsistent", "short")
            if row[f"n_{name}"]
        ]
        assert (match_types, row.item_ids) == (
            [expected_type] if expected_type else [],
            item_ids,
        )
        assert row.contaminated == (
            expected_type in ("verbatim", "reparameterised", "short")
        )
    assert (rows[9].n_reparameterised, rows[10].n_inconsistent) == (7, 7)


def test_short_items_match_but_shortest_do_not_flag_contamination(make_table):
    benchmark_df = make_table(
        [(1, "Who wrote Moby Dick?"), (2, "Yes"), (3, "Who else?")], "item_id"
    )
    documents_df = make_table(
        enumerate(
            [
                "Quiz: who wrote Moby-Dick",
                "Who wrote Emma?",
                "yes, who else, yes",
                "who",
            ]
        )
    )
    assert collect_row_counts(
        find_contamination(documents_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_short",
        "item_ids",
    ) == Counter(
        [
            (0, True, 1, (1,)),
            (1, False, 0, ()),
            (2, False, 3, (2, 3)),
            (3, False, 0, ()),
        ]
    )


def test_variant_is_contaminated_iff_values_map_one_to_one_to_an_item(make_table):
    template = "{} had {} pens when {} came by with {} more and later asked {} to hand {} over to {} again"
    rng = random.Random(7)

    def sample_values(names, numbers):
        return [rng.choice(numbers if position % 2 else names) for position in range(7)]

    def is_bijection(left, right):
        return len(set(left)) == len(set(right)) == len(set(zip(left, right)))

    items = [sample_values(["Ann", "Bob"], ["1", "2"]) for _ in range(8)]
    variants = [
        sample_values(["Kim", "Mary Lou", "Kim"], ["7.5", "forty-two", "7.5"])
        for _ in range(300)
    ]
    expected = [
        any(is_bijection(variant, item) for item in items) for variant in variants
    ]
    benchmark_df = make_table(
        ((n, template.format(*item)) for n, item in enumerate(items)), "item_id"
    )
    documents_df = make_table(
        (n, f"Kim said: {template.format(*variant)}")
        for n, variant in enumerate(variants)
    )
    assert 30 < sum(expected) < 270
    assert collect_row_counts(
        find_contamination(documents_df, benchmark_df), "doc_id", "contaminated"
    ) == Counter(enumerate(expected))


def test_placeholder_only_template_does_not_match(make_table):
    benchmark_df = make_table([(1, " ".join(map(str, range(12))))], "item_id")
    documents_df = make_table(
        [(1, " ".join(map(str, range(50, 62)))), (2, " ".join(map(str, range(12))))]
    )
    assert collect_row_counts(
        find_contamination(documents_df, benchmark_df),
        "doc_id",
        "n_verbatim",
        "contaminated",
    ) == {
        (1, 0, False): 1,
        (2, 3, True): 1,
    }


def test_query_matches_naive_ngram_search(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return list(zip(*(words[offset:] for offset in range(10))))

    benchmark_ngrams = {
        ngram
        for (text,) in read_table_rows(data_dir, "benchmark", "text")
        for ngram in extract_ngrams(text)
    }
    documents = read_table_rows(data_dir, "documents", "doc_id", "text")
    match_counts = {
        doc_id: sum(ngram in benchmark_ngrams for ngram in extract_ngrams(text))
        for doc_id, text in documents
    }
    actual = collect_row_counts(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "n_verbatim", "contaminated"
    )
    assert any(match_counts.values())
    assert actual == Counter(
        (doc_id, count, count > 0) for doc_id, count in match_counts.items()
    )


def test_keeps_edge_case_rows_and_drops_only_contaminated_text_of_shared_id(
    make_table, benchmark
):
    documents_df = make_table(
        [
            *EDGE_CASE_ROWS,
            *[(8, BENCHMARK_ITEMS[2][1]), (None, BENCHMARK_ITEMS[2][1])] * 2,
        ]
    )
    clean_df = drop_contaminated(documents_df, benchmark)
    assert clean_df.dtypes == documents_df.dtypes
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    contaminated_df = find_contamination(documents_df, benchmark).filter("contaminated")
    assert collect_row_counts(contaminated_df, "doc_id", "n_verbatim") == {
        (8, 1): 1,
        (None, 1): 1,
    }


def test_empty_inputs_produce_no_matches(
    make_table, odd_documents, no_documents, benchmark
):
    assert drop_contaminated(odd_documents, make_table([], "item_id")).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(no_documents, benchmark).count() == 0
