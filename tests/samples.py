"""Builders for small test source tables. All instruments, names and prices are synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import count, islice
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelwright import tables

Row = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<date>": pa.list_(pa.date32()),
}

day = date.fromisoformat


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(
    table: tables.Table, rows: Iterable[Mapping[str, Any]]
) -> pa.Table:
    """Build an Arrow table from ``rows`` using the table's declared schema. Missing columns are null."""
    rows = list(rows)
    assert all(
        row.keys() <= table.types.keys() for row in rows
    ), f"a row has a column that {table.name} lacks"
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]),
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    table = tables.Table("sample", (), schema)
    return spark.createDataFrame(
        make_arrow_table(table, (dict(zip(table.columns, row)) for row in rows)), schema
    )


def write_tables(output_dir: Path, **rows: Iterable[Row]) -> str:
    """Write all source tables to ``output_dir`` as Parquet. Tables not named in ``rows`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in tables.SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.pop(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(output_dir)


def generate_weekdays(start: str, n: int) -> list[date]:
    dates = (day(start) + timedelta(offset) for offset in count())
    return list(islice((d for d in dates if d.weekday() < 5), n))


def make_exchange(code: str, **columns: Any) -> Row:
    return {"exchange_code": code, **columns}


def asset(asset_id: str, **columns: Any) -> Row:
    code, ticker, asset_class = asset_id.split(":")
    defaults = {"currency": "USD", "is_active": True, "vendor_type": "Common Stock"}
    return {
        "asset_id": asset_id,
        "exchange_code": code,
        "ticker": ticker,
        "asset_class": asset_class,
        **defaults,
        **columns,
    }


def make_bar(asset_id: str, on: str | date, price: float | None, **columns: Any) -> Row:
    on = day(on) if isinstance(on, str) else on
    return {
        "asset_id": asset_id,
        "date": on,
        "close": price,
        "adjusted_close": price,
        "volume": 100,
        **columns,
    }


def bars(
    asset_id: str, start: str, prices: Sequence[float | None], **columns: Any
) -> list[Row]:
    """Build one bar per price on consecutive weekdays, beginning at ``start``."""
    return [
        make_bar(asset_id, bar_date, price, **columns)
        for bar_date, price in zip(generate_weekdays(start, len(prices)), prices)
    ]


def make_fx_rate(
    currency: str, on: str | date, close: float | None, quote: str = "USD"
) -> Row:
    return {
        "date": day(str(on)),
        "base_currency": currency,
        "quote_currency": quote,
        "close": close,
    }


def make_factor(name: str, on: str | date, value: float | None, **columns: Any) -> Row:
    defaults = {"frequency": "daily", "region": "Global", "model": "FF3"}
    return {
        "factor_name": name,
        "date": day(str(on)),
        "value": value,
        **defaults,
        **columns,
    }


def make_load_log_row(
    asset_id: str, data_type: str, status: str = "ok", **columns: Any
) -> Row:
    code = asset_id.split(":")[0]
    return {
        "asset_id": asset_id,
        "exchange_code": code,
        "data_type": data_type,
        "status": status,
        **columns,
    }


def make_payload(
    arrival: int, data_type: str, source_key: str, content: Any, **columns: Any
) -> Row:
    """Build a landed payload row. Lists and dicts are serialised to JSON in ``body``; bytes go in ``archive``."""
    content_fields = (
        {"archive": content} if isinstance(content, bytes) else {"body": content}
    )
    if isinstance(content, (list, dict)):
        content_fields = {"body": json.dumps(content)}
    defaults = {
        "fetched_at": datetime(2025, 12, 1, 22),
        "vintage_id": "v001",
        "exchange_code": "US",
    }
    return {
        "arrival": arrival,
        "data_type": data_type,
        "source_key": source_key,
        **defaults,
        **content_fields,
        **columns,
    }


def make_zip_archive(members: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
