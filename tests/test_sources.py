"""Tests for parsing landed responses. The malformed bodies and archives are synthetic."""

import csv
import io
import json
import math
import re
import zipfile
from datetime import date, datetime
from itertools import takewhile

import pyarrow.parquet as pq

from panelwright import tables
from panelwright.plans.ingest import land_files
from panelwright.queries import loads
from panelwright.settings import PRICE_RANGE
from panelwright.sources import factor_files, fundamentals, legacy, market_data
from panelwright.sources.profile_fields import PROFILE_SECTIONS
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import make_arrow_table, day, make_df, make_payload, make_zip_archive


def _make_payloads_df(spark, *rows):
    return spark.createDataFrame(
        make_arrow_table(tables.PAYLOADS, rows), tables.PAYLOADS.schema
    )


def _read_landed_payloads(data_dir, data_type):
    rows = pq.read_table(
        f"{data_dir}/landed_payload.parquet", filters=[("data_type", "=", data_type)]
    ).to_pylist()
    return sorted(rows, key=lambda row: row["arrival"])


def _parse_number(sent):
    try:
        return float(sent) if math.isfinite(float(sent)) else None
    except (TypeError, ValueError):
        return None


def _parse_strict_date(sent, pattern="%Y-%m-%d"):
    try:
        parsed = datetime.strptime(sent, pattern).date()
    except (TypeError, ValueError):
        return None
    return parsed if parsed.strftime(pattern) == sent else None


def _parse_archive_rows(payload):
    """Parse the factor values in one archive line by line, as a reference implementation."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload["archive"] or b""))
        csv_name = next(
            name for name in archive.namelist() if name[-4:] in (".csv", ".CSV")
        )
    except (zipfile.BadZipFile, StopIteration):
        return {}
    lines = [
        [cell.strip() for cell in line.split(",")]
        for line in archive.read(csv_name).decode().splitlines()
    ]
    start = next(n for n, cells in enumerate(lines) if cells[0][:1].isdigit())
    data_rows = list(takewhile(lambda cells: cells[0][:1].isdigit(), lines[start:]))
    headers = [re.sub("[- ]", "_", cell.lower()) for cell in lines[start - 1][1:]]
    factor_names = factor_files.FACTOR_LAYOUTS.get(
        max(map(len, data_rows)) - 1, headers
    )
    region, model, frequency = payload["source_key"].split("/")
    values = {}
    for raw_date, *cells in data_rows:
        factor_date = _parse_strict_date(
            raw_date, "%Y%m%d" if frequency == "daily" else "%Y%m"
        )
        for factor_name, value in zip(factor_names, map(_parse_number, cells)):
            if factor_date and value not in (None, -99.99, -999):
                values.setdefault(
                    (factor_date, frequency, region, model, factor_name), value / 100
                )
    return values


def test_factor_archives_match_reference_parser(spark, data_dir):
    archives = _read_landed_payloads(data_dir, "factor_archive")
    expected = [
        (row["arrival"], *key, value)
        for row in archives
        for key, value in _parse_archive_rows(row).items()
    ]
    assert expected
    assert_rows_equal(loads.parse_factor_archives(spark, data_dir), expected)


def test_loaded_factors_match_reference_parser(spark, data_dir):
    values = {}
    for row in _read_landed_payloads(data_dir, "factor_archive"):
        values = _parse_archive_rows(row) | values
    for row in _read_landed_payloads(data_dir, "q_factors"):
        for line in csv.DictReader(io.StringIO(row["body"].lower())):
            month = _parse_strict_date(f"{line['year']}-{line['month']:0>2}-01")
            for name in ("mkt", "me", "ia", "roe", "eg"):
                if month and _parse_number(line[f"r_{name}"]) not in (
                    None,
                    -99.99,
                    -999,
                ):
                    values.setdefault(
                        (month, "monthly", "US", "Q", f"q_{name}"),
                        float(line[f"r_{name}"]) / 100,
                    )
    for row in _read_landed_payloads(data_dir, "ted_spread"):
        for line in csv.DictReader(io.StringIO(row["body"])):
            if (
                _parse_strict_date(line.get("DATE"))
                and _parse_number(line["TEDRATE"]) is not None
            ):
                values.setdefault(
                    (day(line["DATE"]), "monthly", "US", "Spread", "ted"),
                    float(line["TEDRATE"]),
                )
    existing_keys = {
        tuple(row.values())[:5]
        for row in pq.read_table(f"{data_dir}/factor_return.parquet").to_pylist()
    }
    expected = [
        (*key, value) for key, value in values.items() if key not in existing_keys
    ]
    assert {row[3] for row in expected} >= {"FF3", "Q", "Spread"}
    assert_rows_equal(loads.load_factors(spark, data_dir), expected)


def test_factor_archive_edge_cases(spark):
    reversal_csv = "Prose, with 3 digits\n,ST-Rev,LT Rev,RF\n 202401, 1, -99.99\n202401,9,2,x\n202413,1,1,1\n\n202402,5,5,5"
    valid_archive = make_zip_archive(
        {"notes.txt": "202401,1", "data.CSV": reversal_csv, "later.csv": "202405,1"}
    )
    payloads_df = _make_payloads_df(
        spark,
        make_payload(1, "factor_archive", "US/Reversal/monthly", valid_archive),
        make_payload(
            2,
            "factor_archive",
            "US/Momentum/daily",
            make_zip_archive({"a.csv": "20240102,0.5\r\n2024013,1\r\n"}),
        ),
        make_payload(
            3,
            "factor_archive",
            "US/FF3/daily",
            make_zip_archive({"a.csv": "no data at all"}),
        ),
        make_payload(
            4,
            "factor_archive",
            "US/FF3/daily",
            make_zip_archive({"a.txt": "20240102,1"}),
        ),
        make_payload(5, "factor_archive", "US/FF3/daily", valid_archive[:-30]),
        make_payload(6, "factor_archive", "US/FF3/daily", None),
        make_payload(
            7, "factor_archive", "US/FF3/daily", make_zip_archive({"a.csv": "20240102"})
        ),
    )
    january = day("2024-01-01")
    assert_rows_equal(
        factor_files.read_factor_archives(payloads_df).select(
            "arrival", "date", "factor_name", "value"
        ),
        [
            (1, january, "st_rev", 0.01),
            (1, january, "lt_rev", 0.02),
            (2, day("2024-01-02"), "umd", 0.005),
        ],
    )


def test_q_factors_are_converted_from_percent_and_ted_spread_is_unscaled(spark):
    payloads_df = _make_payloads_df(
        spark,
        make_payload(
            1,
            "q_factors",
            "US/Q/monthly",
            " Year ,MONTH,mkt,R_eg,R_F\n2024,1,0.5,2.0,9\n2024,13,1,1,1\n2024,2,-999,,1",
        ),
        make_payload(2, "q_factors", "US/Q/monthly", "month,R_MKT\n1,4"),
        make_payload(
            3,
            "ted_spread",
            "US/Spread/monthly",
            "TEDRATE,DATE\r\n0.51,2024-01-01\r\n.,2024-02-01\r\n",
        ),
        make_payload(
            4, "ted_spread", "US/Spread/monthly", "date,tedrate\n2024-03-01,1"
        ),
    )
    values_df = factor_files.read_factor_values(payloads_df).select(
        "factor_name", "value"
    )
    assert_rows_equal(values_df, [("q_mkt", 0.005), ("q_eg", 0.02), ("ted", 0.51)])


def test_csv_fields_can_contain_commas_quotes_and_newlines(spark):
    lines = '"Alder ""A"", Inc.",AL,TRUE\r\n"Two\nlines",TW,no\n\n5" Disks,DI\n"",,true,extra\n'
    body = "\N{BYTE ORDER MARK}Name,Code,is_delisted\r\n" + lines
    payloads_df = _make_payloads_df(
        spark,
        make_payload(1, "legacy_universe", "a.csv", body),
        make_payload(2, "legacy_universe", "b.csv", ""),
    )
    assert_rows_equal(
        legacy.read_universe(
            legacy.make_payload_export_reader(payloads_df), date.min
        ).select("asset_id", "name", "is_active"),
        [
            ("US:AL:other", 'Alder "A", Inc.', False),
            ("US:TW:other", "Two\nlines", True),
            ("US:DI:other", '5" Disks', True),
            (None, None, False),
        ],
    )


def test_price_response_must_be_a_single_valid_json_array(spark):
    one_bar = '[{"date": "2024-01-02"}]'
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"error": "limit"}',
        one_bar[:-1],
        one_bar + " x",
        one_bar * 2,
        one_bar.replace('"', "'"),
    ]
    invalid_bodies += [
        f'{one_bar},"a":1',
        f"{one_bar},[0]]",
        r'[{"date": "\q"}]',
        "[NaN]",
        json.dumps(one_bar),
    ]
    valid_cases = {
        '[{"date": "2024-01-02", "x": 1, "x": 2}, {"date": "2024-01-03"}]': ("ok", 2),
        "[]": ("no_data", 0),
        f" {one_bar}\n": ("ok", 1),
        json.dumps([None, 3, one_bar[1:-1], {"Date": "2024-01-02"}]): ("ok", 0),
    }
    cases = {**dict.fromkeys(invalid_bodies, ("failed", 0)), **valid_cases}
    log_df = market_data.payload_load_log(
        _make_payloads_df(
            spark,
            *(make_payload(n, "prices", "a", body) for n, body in enumerate(cases)),
        )
    )
    assert_rows_equal(
        log_df.select("arrival", "status", "record_count"),
        [(n, *result) for n, result in enumerate(cases.values())],
    )


def test_140_mb_body_with_long_strings_is_fully_parsed(spark):
    record_expr = """concat('{"date": "2024-01-02", "note": "', repeat('x', 23500000 + int(id)), '"},')"""
    large_df = spark.range(1, numPartitions=1).selectExpr(
        f"concat('[', repeat({record_expr}, 6), '{{}}]') AS body"
    )
    classified_df = market_data.classify_responses(
        large_df.selectExpr("*", "'prices' AS data_type", "NULL AS archive")
    )
    assert collect_sorted_rows(classified_df, "status", "record_count") == [("ok", 6)]


def test_duplicate_json_key_keeps_first_value_and_json_like_strings_are_not_parsed(
    spark,
):
    history = '"2024-05-01": {"epsActual": 1}, "2024-05-01": {"epsActual": 2}, "2024-06-01": "{}"'
    general = json.dumps({"Sector": '{"a": "[b]"}'})
    body = f'{{"Earnings": {{"History": {{{history}}}}}, "General": {general}}}'
    documents = fundamentals.read_documents(
        _make_payloads_df(spark, make_payload(1, "fundamentals", "a", body))
    )
    assert collect_sorted_rows(
        fundamentals.read_section(fundamentals.EARNINGS, documents), "eps_actual"
    ) == [(1.0,)]
    assert collect_sorted_rows(fundamentals.parse_profiles(documents), "sector") == [
        ('{"a": "[b]"}',)
    ]


def test_corrupt_lzma_member_produces_no_rows(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("a.csv", "20240102,0.5\n" * 50)
    corrupt_archive = buffer.getvalue()[:44] + b"\xff" * 8 + buffer.getvalue()[52:]
    payloads_df = _make_payloads_df(
        spark, make_payload(1, "factor_archive", "US/Momentum/daily", corrupt_archive)
    )
    assert factor_files.read_factor_archives(payloads_df).isEmpty()


def test_reverse_fx_pair_is_inverted_only_when_direct_pair_is_missing(spark):
    quote = {"date": "2024-01-02", "open": 0, "high": 200, "low": 100, "close": 125}
    payloads_df = _make_payloads_df(
        spark,
        make_payload(1, "fx", "USD-JPY", [quote]),
        make_payload(2, "fx", "JPY-USD", []),
        make_payload(3, "fx", "USD-CHF", [quote]),
        make_payload(4, "fx", "CHF-USD", [{"date": "junk"}]),
    )
    rates = market_data.read_usd_rates(
        payloads_df,
        make_df(spark, "currency string", [("JPY",), ("CHF",)]),
        PRICE_RANGE,
    )
    assert_rows_equal(
        rates.select("base_currency", *tables.PRICE_FIELDS),
        [("JPY", 0.0, 0.01, 0.005, 0.008, None)],
    )


def test_deduplication_prefers_first_record_and_quarterly_over_annual(spark):
    same_day = {"dateFormatted": "2024-03-31"}
    document = {
        "Earnings": {
            "History": {
                "9": {"reportDate": "2024-05-01", "epsActual": 1},
                "2024-05-01": {"epsActual": 2},
            }
        },
        "outstandingShares": {
            "annual": {"0": {**same_day, "shares": 5}},
            "quarterly": {"1": 7, "0": same_day},
        },
    }
    payloads_df = _make_payloads_df(
        spark,
        make_payload(2, "fundamentals", "a", document),
        make_payload(1, "fundamentals", "a", {"error": None}),
    )
    documents = fundamentals.read_documents(payloads_df)
    assert collect_sorted_rows(
        fundamentals.read_section(fundamentals.EARNINGS, documents), "eps_actual"
    ) == [(1.0,)]
    assert collect_sorted_rows(
        fundamentals.read_section(fundamentals.SHARE_COUNTS, documents), "shares_raw"
    ) == [(None,)]


def test_profiles_match_reference_parser(spark, data_dir):
    def parse_int(sent):
        return None if _parse_number(sent) is None else int(_parse_number(sent))

    parsers = {
        "string": lambda sent: sent,
        "date": _parse_strict_date,
        "double": _parse_number,
        "int": parse_int,
        "bigint": parse_int,
    }
    latest_documents = {}
    for row in _read_landed_payloads(data_dir, "fundamentals"):
        document = (
            json.loads(row["body"])
            if (row["body"] or "").startswith("{")
            else {"error": True}
        )
        if "error" not in document:
            latest_documents[row["source_key"]] = {
                key: value for key, value in document.items() if isinstance(value, dict)
            }
    fields = [
        (section, field)
        for section, section_fields in PROFILE_SECTIONS.items()
        for field in section_fields
    ]
    expected = [
        (
            asset_id,
            *(
                parsers[field.type](document.get(section, {}).get(field.source))
                for section, field in fields
            ),
        )
        for asset_id, document in latest_documents.items()
    ]
    profiles = loads.load_profiles(spark, data_dir)
    assert len(fields) == 76
    assert profiles.dtypes == list(tables.PROFILES.types.items())
    assert_rows_equal(profiles, expected)


def test_land_files_ingests_payloads_idempotently(make_store, tmp_path):
    archive = make_zip_archive({"a.csv": "202401,1"})
    files = {
        "data_type=prices/exchange_code=US/7_US%3AA_B%3Aequity.json": b"[]",
        "data_type=prices/exchange_code=US/notes.txt": b"not a response",
        "data_type=factor_archive/exchange_code=-/8_US%2FMomentum%2Fmonthly.zip": archive,
    }
    for name, content in files.items():
        path = tmp_path / "landing" / "vintage_id=001" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    store = make_store()
    assert [
        land_files(store, str(tmp_path / "landing")).counts["added"] for _ in range(2)
    ] == [2, 0]
    assert_rows_equal(
        store.read(tables.PAYLOADS).drop("fetched_at"),
        [
            (7, "prices", "US", "US:A_B:equity", "001", "[]", None),
            (8, "factor_archive", None, "US/Momentum/monthly", "001", None, archive),
        ],
    )
