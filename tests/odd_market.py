"""Synthetic market data with frequent edge cases: ties, nulls, gaps, shared identifiers and duplicates."""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.samples import (
    Row,
    asset,
    make_load_log_row,
    make_bar,
    make_exchange,
    make_factor,
    make_payload,
    make_fx_rate,
    generate_weekdays,
    write_tables,
)

START = date(2019, 1, 1)
NUM_DAYS = 1900
ISINS = (
    None,
    None,
    "",
    "AA000001101",
    "AA000001202",
    "BB000002101",
    *(f"CC0000{n:02d}101" for n in range(25)),
)
NAMES = (
    None,
    "",
    "--",
    "Class A",
    "Ünit Trust REIT",
    "Alder Class A",
    "alder, class b",
    "ALDER",
    "Birch Unit ADR",
)
CURRENCIES = ("USD", "USD", "USD", "EUR", "GBX", "ILA", "OLD", "usd", "", None)
MALFORMED_VALUES = (None, "", "None", "NaN", "n/a", "2024", "2023-02-30", "0000-00-00")


def write_edge_case_market(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseMarketGenerator(random.Random(seed))
    prices = list(generator.prices())
    return write_tables(
        output_dir,
        dim_exchange=generator.exchanges(),
        dim_asset=generator.assets(),
        symbol_history=generator.history(),
        raw_price_daily=generator.shuffled(prices),
        raw_price_staging=generator.staged(prices),
        raw_split=generator.splits(),
        raw_dividend=generator.dividends(),
        raw_fundamental=generator.statements(),
        raw_fx_daily=generator.rates(),
        factor_return=generator.factors(),
        meta_download_log=generator.log(),
        landed_payload=generator.payloads(),
    )


class _EdgeCaseMarketGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        exchange_codes = (
            "US",
            "US",
            "LN",
            "QZ",
            "BLK",
            "GONE",
            "INDX",
            "GBOND",
            "FOREX",
        )
        asset_ids = {
            f"{self.pick(*exchange_codes)}:T{rng.randrange(14)}:{self.pick(*['equity'] * 5, 'etf')}"
            for _ in range(90)
        }
        self.known = sorted(asset_ids)
        self.ids = [*self.known, "US:STRAY:equity"]

    def pick(self, *options):
        return self.rng.choice(options)

    def shuffled(self, rows: list) -> list:
        return self.rng.sample(rows, len(rows))

    def days(self, n: int) -> list[date]:
        return [
            START + timedelta(offset)
            for offset in self.rng.sample(range(-30, NUM_DAYS + 30), n)
        ]

    def some_day(self) -> date:
        return self.days(1)[0]

    def name(self) -> str | None:
        return self.pick(*NAMES, *(f"Firm {n}" for n in range(12)))

    def exchanges(self) -> list[Row]:
        holidays = [*self.days(150), *self.days(20) * 2, None]
        currency_retirement = {
            "retired_currency": "OLD",
            "retired_on": date(2021, 6, 15),
            "retired_per_unit": 8.0,
        }
        return [
            make_exchange(
                "US",
                country_iso2="US",
                region="North America",
                factor_region="US",
                holidays=holidays,
            ),
            make_exchange(
                "LN",
                country_iso2="GB",
                factor_region="Europe",
                price_floor=9.0,
                name_tokens=["alder", None],
            ),
            make_exchange(
                "QZ",
                region="Europe",
                default_currency="EUR",
                holidays=[],
                factor_region="Thin",
                **currency_retirement,
            ),
            make_exchange(
                "BLK", country_iso2="XX", region="Elsewhere", is_blacklisted=True
            ),
            *(
                make_exchange(code, is_blacklisted=code != "FOREX")
                for code in ("INDX", "GBOND", "FOREX", "EMPTY")
            ),
        ]

    def assets(self) -> Iterator[Row]:
        for asset_id in self.known:
            yield asset(
                asset_id,
                isin=self.pick(*ISINS, *[None] * 20),
                name=self.name(),
                currency=self.pick(*CURRENCIES),
                country_domicile=self.pick("US", "US", "GB", "", None),
                is_active=self.pick(True, False, None),
                vendor_type=self.pick(*["Common Stock"] * 4, "common stock", None),
                venue=self.pick("NYSE", "OTC", None),
                delist_date=self.pick(None, self.some_day()),
                delist_reason=self.pick("performance", "merger", None),
                realized_return=self.pick(None, None, -0.2),
            )

    def history(self) -> Iterator[Row]:
        for asset_id in self.ids:
            for valid_from in self.days(self.rng.randrange(4)):
                attributes = {
                    "isin": self.pick(*ISINS, *[None] * 20),
                    "name": self.name(),
                    "currency": self.pick(*CURRENCIES),
                }
                row = {
                    "asset_id": asset_id,
                    "valid_from": valid_from,
                    "country_domicile": self.pick("US", None),
                    **attributes,
                }
                yield from [row] * self.pick(1, 1, 2)

    def prices(self) -> Iterator[Row]:
        for asset_id in self.ids:
            has_long_history = self.rng.random() < 0.12
            bar_date = START + timedelta(
                0 if has_long_history else self.rng.randrange(NUM_DAYS // 2)
            )
            price = 10.0
            for _ in range(1500 if has_long_history else self.pick(1, 2, 40, 150, 300)):
                bar_date += timedelta(
                    1
                    if has_long_history
                    else self.rng.choices((1, 3, 35, 90, 91), (200, 30, 1, 1, 1))[0]
                )
                price = max(
                    1.0, round(price + self.pick(0, 0, 0, self.rng.gauss(0, 0.3)), 2)
                )
                bad_prices = (None, 0.0, -1.0, 99_000.0, 999_999.99, price * 6)
                close = self.rng.choices(
                    (price, *bad_prices), (600, *[1] * len(bad_prices))
                )[0]
                adjusted_close = self.pick(*[close] * 60, price, None)
                yield make_bar(
                    asset_id,
                    bar_date,
                    close,
                    adjusted_close=adjusted_close,
                    volume=self.pick(None, 0, 100, 250, 250),
                )

    def staged(self, prices: list[Row]) -> list[Row]:
        rows = []
        for existing_bar in self.rng.sample(prices, 250):
            bar_date = existing_bar["date"] + timedelta(self.pick(-1, 0, 1, 2, 400))
            for _ in range(self.pick(1, 2, 3)):
                price = self.pick(None, 0.0, 5.0, 40.0, existing_bar["close"])
                rows.append(
                    make_bar(
                        existing_bar["asset_id"],
                        bar_date,
                        price,
                        volume=self.pick(None, existing_bar["volume"]),
                    )
                )
        rows = [
            {**row, "arrival": arrival}
            for arrival, row in enumerate(self.shuffled(rows))
        ]
        return self.shuffled(rows + rows[:40])

    def splits(self) -> Iterator[Row]:
        ratios = (
            "2/1",
            " 3 / 2 ",
            "1.0/10.0",
            "21/20",
            "2:1",
            "3/0",
            "0/1",
            "-2/1",
            "1e1/1",
            "",
            None,
        )
        for asset_id in self.ids:
            for split_date in self.days(self.pick(0, 3, 12)):
                yield {
                    "asset_id": asset_id,
                    "date": split_date,
                    "split_ratio": self.pick(*ratios),
                }

    def dividends(self) -> Iterator[Row]:
        for asset_id in self.ids:
            for dividend_date in self.days(self.pick(0, 25)):
                for value in self.rng.sample(
                    (0.25, 0.5, 2.0, 0.0, -1.0, 999_999.99), self.pick(1, 2)
                ):
                    yield {
                        "asset_id": asset_id,
                        "date": dividend_date,
                        "value": value,
                        "unadjusted_value": self.pick(None, 0.125, 0.0),
                    }

    def statements(self) -> Iterator[Row]:
        quarter_ends = [
            date(year, month, 1) - timedelta(1)
            for year in range(2018, 2024)
            for month in (3, 6, 9, 12)
        ]
        quarterly_series = [
            ("quarterly", line_item)
            for line_item in ("sharesOutstanding", "bookEquity", "totalAssets")
        ]
        for asset_id in self.ids:
            for period_type, line_item in [
                *quarterly_series,
                ("yearly", "bookEquity"),
                ("weekly", "bookEquity"),
            ]:
                for report_date in self.rng.sample(quarter_ends, 12):
                    yield {
                        "asset_id": asset_id,
                        "report_date": report_date,
                        "period_type": period_type,
                        "statement_type": "Balance_Sheet",
                        "line_item": line_item,
                        "filing_date": self.pick(
                            None,
                            *(
                                report_date + timedelta(lag_days)
                                for lag_days in (30, 123, 500)
                            ),
                        ),
                        "value": self.pick(
                            None,
                            0.0,
                            -5.0,
                            *(self.rng.uniform(1e3, 1e6) for _ in range(9)),
                        ),
                    }

    def rates(self) -> Iterator[Row]:
        currency_pairs = (
            ("EUR", "USD"),
            ("GBP", "USD"),
            ("OLD", "USD"),
            ("GBP", "EUR"),
            ("ILS", "EUR"),
        )
        for base, quote in currency_pairs:
            for rate_date in self.rng.sample(
                generate_weekdays("2019-06-01", 1000), self.pick(60, 900)
            ):
                yield make_fx_rate(
                    base,
                    rate_date,
                    self.pick(
                        None, 0.0, *(self.rng.uniform(1.0, 1.2) for _ in range(20))
                    ),
                    quote,
                )

    def factors(self) -> Iterator[Row]:
        monthly_dates = [
            date(year, month, day)
            for year in range(2019, 2023)
            for month in range(1, 13)
            for day in (1, 15)
        ]
        models_by_region = {
            "US": ("FF3", "FF5"),
            "Global": ("FF3", "Q"),
            "Europe": ("FF5",),
            "Thin": ("FF3",),
        }
        for region, models in models_by_region.items():
            for frequency, dates in (
                ("daily", generate_weekdays("2019-01-01", 1100)),
                ("monthly", monthly_dates),
            ):
                names = ["rf"] if region == "Thin" else ["mkt_rf", "smb", "hml", "rf"]
                for model, name, factor_date in (
                    (model, name, factor_date)
                    for model in models
                    for name in names
                    for factor_date in dates
                ):
                    value = self.rng.gauss(0, 1e-4 if name == "rf" else 0.01)
                    if self.rng.random() < 0.99:
                        value = value if self.rng.random() < 0.995 else None
                        yield make_factor(
                            name,
                            factor_date,
                            value,
                            region=region,
                            model=model,
                            frequency=frequency,
                        )

    def log(self) -> Iterator[Row]:
        for _ in range(260):
            data_type = self.pick(
                "prices",
                "prices",
                "prices",
                "splits",
                "dividends",
                "fundamentals",
                None,
            )
            completed_at = self.pick(
                None,
                datetime(2025, 3, 30) + timedelta(minutes=15 * self.rng.randrange(20)),
            )
            status = self.pick("ok", "ok", "failed", "no_data", "OK", None)
            yield make_load_log_row(
                self.pick(*self.ids),
                data_type,
                status,
                completed_at=completed_at,
                record_count=self.pick(None, 7),
            )

    def payloads(self) -> Iterator[Row]:
        responses = self.shuffled([self.response() for _ in range(900)])
        for arrival, (data_type, source_key, content) in enumerate(responses):
            content = self.pick(
                *[content] * 12,
                None,
                [],
                {"error": "limit"},
                '[{"date": "2020-',
                "<html>",
            )
            code = self.pick(
                "US", "US", "LN", "BLK", "INDX", "GBOND", "FOREX", "GONE", None
            )
            yield make_payload(
                arrival,
                data_type,
                source_key,
                content,
                exchange_code=code,
                vintage_id=self.pick("v1", "v2", "v10"),
            )

    def response(self) -> tuple[str, str, object]:
        dates = (
            "1960-01-04",
            "2020-03-02",
            "2020-03-03",
            "2021-05-01",
            "2022-07-31",
            "2026-01-05",
        )

        def random_date():
            return self.pick(*dates * 4, *MALFORMED_VALUES)

        def random_number():
            return self.pick(
                1.5, 2, "2.75", "1e2", 0, -3.25, 12.9, *MALFORMED_VALUES[:5]
            )

        def make_array(factory) -> list:
            return [
                self.pick(*[factory()] * 9, None, 7, "n/a", [])
                for _ in range(self.rng.randrange(1, 7))
            ]

        def make_record(**fields) -> dict:
            return {
                name: value
                for name, value in fields.items()
                if self.rng.random() < 0.93
            }

        def make_price(**extra_fields) -> dict:
            numeric_fields = {
                name: random_number()
                for name in ("open", "high", "low", "close", "adjusted_close", "volume")
            }
            return make_record(date=random_date(), **numeric_fields, **extra_fields)

        def make_map(factory) -> object:
            return self.pick(
                *[{self.pick(*dates, "0", "1"): entry for entry in make_array(factory)}]
                * 8,
                None,
                [factory()],
            )

        def make_symbol() -> dict:
            vendor_type = self.pick(
                "Common Stock", "Common Stock", "ETF", "etf", "", None
            )
            attributes = {
                "Name": self.name(),
                "Isin": self.pick(*ISINS),
                "Currency": self.pick(*CURRENCIES),
            }
            return make_record(
                Code=self.pick("", f"T{self.rng.randrange(40)}"),
                Type=vendor_type,
                Country=self.pick("US", ""),
                **attributes,
            )

        def make_insider_trade() -> dict:
            return make_record(
                date=random_date(),
                transactionDate=random_date(),
                transactionShares=random_number(),
                ownerName="",
            )

        def make_fundamentals() -> dict:
            periods = {
                name: make_map(
                    lambda: make_record(filing_date=random_date(), cash=random_number())
                )
                for name in ("yearly", "daily")
            }
            share_counts = {
                name: make_map(
                    lambda: make_record(
                        dateFormatted=random_date(), shares=random_number()
                    )
                )
                for name in ("annual", "quarterly")
            }
            return make_record(
                Financials={
                    "Cash_Flow": {**periods, "currency_symbol": "USD"},
                    "Notes": periods,
                    "Balance_Sheet": 3,
                },
                Earnings={
                    "History": make_map(
                        lambda: make_record(
                            reportDate=random_date(), epsActual=random_number()
                        )
                    )
                },
                outstandingShares=self.pick(share_counts, share_counts, []),
                InsiderTransactions=self.pick(
                    make_array(make_insider_trade), make_map(make_insider_trade)
                ),
                ETF_Data={
                    "Holdings": make_map(
                        lambda: make_record(
                            **{"Code": "X", "Assets_%": random_number()}
                        )
                    )
                },
            )

        asset_id = self.pick(*self.ids)
        currency_pair = self.pick("EUR-USD", "USD-EUR", "USD-JPY", "USD-OLD", "GBP-EUR")
        return self.pick(
            ("prices", asset_id, make_array(make_price)),
            (
                "splits",
                asset_id,
                make_array(
                    lambda: make_record(
                        date=random_date(), split=self.pick("2/1", " x ", "", None)
                    )
                ),
            ),
            (
                "dividends",
                asset_id,
                make_array(
                    lambda: make_record(
                        date=random_date(),
                        value=random_number(),
                        recordDate=random_date(),
                    )
                ),
            ),
            ("fundamentals", asset_id, make_fundamentals()),
            (
                "bulk_prices",
                "2020-03-02/page-0",
                make_array(lambda: make_price(code=f"T{self.rng.randrange(16)}")),
            ),
            ("fx", currency_pair, make_array(make_price)),
            (
                self.pick("symbols_active", "symbols_delisted"),
                "page-0",
                make_array(make_symbol),
            ),
            (
                "macro",
                self.pick("US/growth", "GB/debt/net", "XX/growth", "US"),
                make_array(
                    lambda: make_record(
                        Date=random_date(),
                        date=random_date(),
                        Value=random_number(),
                        value=random_number(),
                        Period="",
                    )
                ),
            ),
            (
                "index_members",
                self.pick("WIDE", "NARROW"),
                make_array(
                    lambda: make_record(
                        asset_id=self.pick(*self.ids),
                        start_date=random_date(),
                        end_date=random_date(),
                    )
                ),
            ),
        )
