"""Parsers for fundamentals documents: one nested JSON object per instrument, loaded into six tables.

Each section reader returns all records with an ``is_accepted`` validity flag so that jobs can count rejected
records. :func:`to_table_rows` converts the accepted records to rows of the section's target table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import aggregate
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.functions.parsing import parse_date, parse_number
from panelwright.functions.text import literals
from panelwright.sources.json_text import (
    BODY_DOCUMENT,
    parse_json_array,
    parse_json_object,
    scalar,
)
from panelwright.sources.profile_fields import PROFILE_SECTIONS
from panelwright.sources.records import Field, parse_json_structs, filter_by_data_type

STATEMENT_TYPES = ("Balance_Sheet", "Income_Statement", "Cash_Flow")
PERIOD_TYPES = ("quarterly", "yearly")
# Reporting period metadata fields, which are excluded from the line items.
PERIOD_ATTRIBUTES = ("date", "filing_date", "currency_symbol")
# Placeholders the vendor uses for an unknown trade date.
UNKNOWN_TRADE_DATES = ("", "None", "0000-00-00")

EARNINGS_FIELDS = (
    Field("eps_actual", "double", "epsActual"),
    Field("eps_estimate", "double", "epsEstimate"),
    Field("eps_difference", "double", "epsDifference"),
    Field("surprise_pct", "double", "surprisePercent"),
)
SHARE_COUNT_FIELDS = (
    Field("shares_mln", "double", "sharesMln"),
    Field("shares_raw", "bigint", "shares"),
)
TRADE_FIELDS = (
    Field("owner_name", sent_as="ownerName"),
    Field("transaction_type", sent_as="transactionType"),
    Field("shares", "bigint", "transactionShares"),
    Field("value", "double", "transactionValue"),
    Field("owner_title", sent_as="ownerTitle"),
    Field("security_name", sent_as="securityName"),
)
HOLDING_FIELDS = (
    Field("holding_code", sent_as="Code"),
    Field("holding_name", sent_as="Name"),
    Field("holding_isin", sent_as="ISIN"),
    Field("weight_pct", "double", "Assets_%"),
    Field("sector", sent_as="Sector"),
    Field("country", sent_as="Country"),
    Field("asset_class", sent_as="Asset_Class"),
)


def read_documents(payloads: DataFrame) -> DataFrame:
    """Parse each valid document into a ``document`` column that maps section names to their JSON."""
    # Filter inside the generator so each body is parsed once. A separate filter would parse it again.
    document_expr = f"explode(array_compact(array({BODY_DOCUMENT}))) AS document"
    return filter_by_data_type(payloads, "fundamentals").selectExpr(
        "arrival", "source_key AS asset_id", document_expr
    )


def read_newest_documents(payloads: DataFrame) -> DataFrame:
    """Return the latest valid document for each instrument, by ``arrival``."""
    latest_arrivals_df = aggregate(
        read_documents(payloads), ["asset_id"], "max(arrival) AS arrival"
    )
    return read_documents(payloads.join(latest_arrivals_df, "arrival", "left_semi"))


def parse_profiles(documents: DataFrame) -> DataFrame:
    """Flatten each document's scalar profile fields into one wide row."""
    structs = {
        name: parse_json_structs(f"array({_section_json_expr(name)})", fields)
        for name, fields in PROFILE_SECTIONS.items()
    }
    sections = ", ".join(f"{expr}[0] AS {name}" for name, expr in structs.items())
    columns = ", ".join(
        field.typed(f"sent.{name}")
        for name, fields in PROFILE_SECTIONS.items()
        for field in fields
    )
    # As top-level columns, this many casts would generate a single method too large for the JVM to JIT-compile.
    return documents.selectExpr(
        "asset_id",
        f"inline(transform(array(struct({sections})), sent -> struct({columns})))",
    )


def statement_records(documents: DataFrame) -> DataFrame:
    """Extract one record per statement, period type, report date and line item."""
    statement_args = ", ".join(
        f"'{name}', {parse_json_object(f'financials.{name}')}"
        for name in STATEMENT_TYPES
    )
    period_args = ", ".join(f"'{name}', periods.{name}" for name in PERIOD_TYPES)
    reports_df = (
        documents.selectExpr(
            "arrival",
            "asset_id",
            f"{parse_json_object(_section_json_expr('Financials'))} AS financials",
        )
        .selectExpr(
            "* EXCEPT (financials)",
            f"explode(map({statement_args})) AS (statement_type, periods)",
        )
        .selectExpr(
            "* EXCEPT (periods)",
            f"explode(map({period_args})) AS (period_type, reports)",
        )
        .selectExpr(
            "* EXCEPT (reports)",
            f"posexplode({parse_json_object('reports')}) AS (report_no, report_key, report)",
        )
        .selectExpr(
            "* EXCEPT (report)",
            f"explode(array({parse_json_object('report')})) AS items",
        )
        .selectExpr(
            "* EXCEPT (report_key)",
            f"{parse_date('report_key')} AS report_date",
            f"{parse_date('items.filing_date')} AS filing_date",
            f"{scalar('items.currency_symbol')} AS currency_symbol",
        )
    )
    items_df = reports_df.selectExpr(
        "* EXCEPT (items)", "posexplode(items) AS (entry_no, item_key, sent)"
    )
    return items_df.filter(
        f"item_key NOT IN ({literals(PERIOD_ATTRIBUTES)})"
    ).selectExpr(
        "* EXCEPT (item_key, sent)",
        f"{scalar('item_key')} AS line_item",
        f"{parse_number('sent')} AS value",
        "report_date IS NOT NULL AND value IS NOT NULL AS is_accepted",
    )


def earnings_records(documents: DataFrame) -> DataFrame:
    """Extract actual and estimated earnings per share without adjusting the vendor's values."""
    history_df = documents.selectExpr(
        "arrival", "asset_id", f"{_section_json_expr('Earnings', 'History')} AS section"
    )
    return _explode_dated_records(
        history_df, Field("report_date", sent_as="reportDate"), EARNINGS_FIELDS
    )


def share_count_records(documents: DataFrame) -> DataFrame:
    """Extract outstanding share counts. ``section_no`` is 0 for quarterly records and 1 for annual records."""
    sections = ", ".join(
        _section_json_expr("outstandingShares", name)
        for name in ("quarterly", "annual")
    )
    counts_df = documents.selectExpr(
        "arrival", "asset_id", f"posexplode(array({sections})) AS (section_no, section)"
    )
    return _explode_dated_records(
        counts_df, Field("date", sent_as="dateFormatted"), SHARE_COUNT_FIELDS
    )


def insider_trade_records(documents: DataFrame) -> DataFrame:
    """Extract insider trades from either a JSON array or a JSON object."""
    fields = (
        Field("day", sent_as="date"),
        Field("trade_day", sent_as="transactionDate"),
        *TRADE_FIELDS,
    )
    trades = _section_json_expr("InsiderTransactions")
    date_expr = f"IF(coalesce(record.day, '') IN ({literals(UNKNOWN_TRADE_DATES)}), record.trade_day, record.day)"
    return _explode_records(
        documents,
        f"coalesce({parse_json_array(trades)}, map_values({parse_json_object(trades)}))",
        fields,
    ).selectExpr(
        "arrival",
        "asset_id",
        f"{parse_date(date_expr)} AS date",
        *(field.typed("record") for field in TRADE_FIELDS),
        "date IS NOT NULL AS is_accepted",
    )


def holding_records(documents: DataFrame) -> DataFrame:
    """Extract fund holdings. Weights stay in percent and are not rescaled."""
    holdings_expr = parse_json_object(_section_json_expr("ETF_Data", "Holdings"))
    return _explode_records(
        documents, f"map_values({holdings_expr})", HOLDING_FIELDS
    ).selectExpr(
        "arrival",
        "asset_id",
        *(field.typed("record") for field in HOLDING_FIELDS),
        "record IS NOT NULL AS is_accepted",
    )


@dataclass(frozen=True)
class DocumentSection:
    """A document section with repeated records, and its target table.

    A section with a ``precedence`` is a history: deduplication keeps the first record per key, so restatements never
    overwrite the original reports. A section without one is a snapshot that replaces all stored rows for its instrument.
    """

    table: tables.Table
    records: Callable[[DataFrame], DataFrame]
    precedence: Sequence[str] = ()


STATEMENTS = DocumentSection(
    tables.STATEMENTS, statement_records, ("arrival", "report_no", "entry_no")
)
EARNINGS = DocumentSection(tables.EARNINGS, earnings_records, ("arrival", "entry_no"))
SHARE_COUNTS = DocumentSection(
    tables.SHARE_COUNTS, share_count_records, ("arrival", "section_no", "entry_no")
)
INSIDER_TRADES = DocumentSection(tables.INSIDER_TRADES, insider_trade_records)
ETF_HOLDINGS = DocumentSection(tables.ETF_HOLDINGS, holding_records)
SECTIONS = (STATEMENTS, EARNINGS, SHARE_COUNTS, INSIDER_TRADES, ETF_HOLDINGS)


def to_table_rows(section: DocumentSection, records_df: DataFrame) -> DataFrame:
    """Project accepted records onto the target table's columns, deduplicating if the section has a ``precedence``."""
    accepted_df = records_df.filter("is_accepted")
    if section.precedence:
        accepted_df = deduplicate_by_key(
            accepted_df, section.table.key, section.precedence
        )
    return accepted_df.selectExpr(*section.table.columns)


def read_section(section: DocumentSection, documents: DataFrame) -> DataFrame:
    """Extract a section from the documents as rows of its target table."""
    return to_table_rows(section, section.records(documents))


def _section_json_expr(name: str, subsection: str | None = None) -> str:
    """Build a SQL expression for the JSON of a document section or subsection."""
    section_expr = f"document['{name}']"
    return (
        section_expr
        if subsection is None
        else f"{parse_json_object(section_expr)}['{subsection}']"
    )


def _explode_records(
    documents: DataFrame, array_expr: str, fields: Sequence[Field]
) -> DataFrame:
    return documents.selectExpr(
        "arrival",
        "asset_id",
        f"explode({parse_json_structs(array_expr, fields)}) AS record",
    )


def _explode_dated_records(
    sections_df: DataFrame, date_field: Field, fields: Sequence[Field]
) -> DataFrame:
    """Explode the JSON object in ``section`` into records, falling back to the object key when the date is blank."""
    entries_expr = (
        f"posexplode({parse_json_object('section')}) AS (entry_no, member_key, member)"
    )
    records_df = sections_df.selectExpr("* EXCEPT (section)", entries_expr).selectExpr(
        "* EXCEPT (member)",
        f"explode({parse_json_structs('array(member)', (date_field, *fields))}) AS record",
    )
    date_expr = f"coalesce(nullif(record.{date_field.column}, ''), member_key)"
    return records_df.selectExpr(
        "* EXCEPT (member_key, record)",
        f"{parse_date(date_expr)} AS {date_field.column}",
        *(field.typed("record") for field in fields),
        f"record IS NOT NULL AND {date_field.column} IS NOT NULL AS is_accepted",
    )
