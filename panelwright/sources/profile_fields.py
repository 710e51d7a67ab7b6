"""Definitions of the scalar fields in a fundamentals document that make up an instrument's profile."""

from __future__ import annotations

import re

from panelwright.sources.records import Field

_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def _make_fields(
    sql_type: str, source_names: str = "", prefix: str = "", **aliases: str
) -> list[Field]:
    """Build fields of one SQL type.

    Each of the space-separated ``source_names`` becomes a snake_case column starting with ``prefix``.
    ``aliases`` maps explicit column names to vendor field names.
    """
    column_mapping = {
        prefix + _CAMEL_CASE_BOUNDARY.sub("_", name).lower(): name
        for name in source_names.split()
    } | aliases
    return [Field(column, sql_type, name) for column, name in column_mapping.items()]


# Vendor field mappings, keyed by document section.
PROFILE_SECTIONS = {
    "General": [
        *_make_fields("string", "Description Sector Industry"),
        *_make_fields(
            "string",
            gics_sector="GicSector",
            gics_group="GicGroup",
            gics_industry="GicIndustry",
            gics_sub_industry="GicSubIndustry",
        ),
        *_make_fields("string", "FiscalYearEnd"),
        *_make_fields("date", "IPODate"),
        *_make_fields("string", "InternationalDomestic Address Phone WebURL LogoURL"),
        *_make_fields("int", "FullTimeEmployees"),
        *_make_fields("string", "LEI PrimaryTicker HomeCategory"),
    ],
    "Highlights": [
        *_make_fields(
            "double",
            market_cap="MarketCapitalization",
            market_cap_mln_usd="MarketCapitalizationMlnUSD",
        ),
        *_make_fields(
            "double", "EBITDA PERatio PEGRatio BookValue DividendShare DividendYield"
        ),
        *_make_fields(
            "double",
            eps="EarningsShare",
            eps_estimate_current_yr="EPSEstimateCurrentYear",
            eps_estimate_next_yr="EPSEstimateNextYear",
        ),
        *_make_fields(
            "double",
            "ProfitMargin OperatingMarginTTM",
            roa_ttm="ReturnOnAssetsTTM",
            roe_ttm="ReturnOnEquityTTM",
        ),
        *_make_fields(
            "double", "RevenueTTM RevenuePerShareTTM GrossProfitTTM DilutedEpsTTM"
        ),
    ],
    "Valuation": [
        *_make_fields(
            "double", "TrailingPE ForwardPE PriceSalesTTM PriceBookMRQ EnterpriseValue"
        ),
        *_make_fields(
            "double",
            ev_revenue="EnterpriseValueRevenue",
            ev_ebitda="EnterpriseValueEbitda",
        ),
    ],
    "SharesStats": [
        *_make_fields("bigint", "SharesOutstanding SharesFloat"),
        *_make_fields("double", "PercentInsiders PercentInstitutions"),
        *_make_fields(
            "bigint", "SharesShort", shares_short_prior_mo="SharesShortPriorMonth"
        ),
        *_make_fields("double", "ShortRatio"),
        *_make_fields(
            "double",
            short_pct_outstanding="ShortPercentOutstanding",
            short_pct_float="ShortPercentFloat",
        ),
    ],
    "Technicals": _make_fields(
        "double",
        beta_vendor="Beta",
        week_52_high="52WeekHigh",
        week_52_low="52WeekLow",
        day_50_ma="50DayMA",
        day_200_ma="200DayMA",
    ),
    "ETF_Data": [
        *_make_fields("string", "Company_Name Company_URL Asset_Class", prefix="etf_"),
        *_make_fields("double", "Net_Expense_Ratio Total_Assets Yield", prefix="etf_"),
        *_make_fields("date", "Inception_Date", prefix="etf_"),
    ],
    "AnalystRatings": [
        *_make_fields("string", "Rating", prefix="analyst_"),
        *_make_fields("double", "TargetPrice", prefix="analyst_"),
        *_make_fields("int", "StrongBuy Buy Hold Sell StrongSell", prefix="analyst_"),
    ],
    "ESGScores": _make_fields(
        "double",
        esg_score="totalEsg",
        esg_environment="environmentScore",
        esg_social="socialScore",
        esg_governance="governanceScore",
    ),
}

PROFILE_FIELDS = [field for fields in PROFILE_SECTIONS.values() for field in fields]
