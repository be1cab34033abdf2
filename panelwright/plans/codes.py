"""Code-to-label mappings for the statistical data sources."""

CREDIT_GAP_SERIES = {"A": "actual", "B": "trend_hp_filter", "C": "trend_actual"}

BORROWERS = {
    "G": "general_government",
    "H": "households_and_npishs",
    "C": "non_financial_sector",
    "N": "non_financial_corporations",
    "P": "private_non_financial_sector",
}
LENDERS = {"A": "all_sectors", "B": "domestic_banks"}
LENDER_COLUMN_SUFFIXES = {"A": "_all_sector", "B": "_domestic_banks"}
VALUATIONS = {"M": "market_value", "N": "nominal_value"}
CREDIT_UNITS = {
    "770": "pct_of_gdp",
    "799": "pct_of_gdp_ppp",
    "USD": "usd",
    "XDC": "domestic_currency",
}
ADJUSTMENTS = {"A": "adjusted_for_break", "U": "unadjusted"}

DEBT_SERVICE_BORROWERS = {
    "H": "households_and_npishs",
    "N": "non_financial_corporations",
    "P": "private_non_financial_sector",
}

PRICE_BASES = {"N": "nominal", "R": "real"}
HOUSE_PRICE_UNITS = {"628": "index_vs_2010", "771": "yoy_changes_pct"}

COVERED_AREAS = {
    "0": "whole_country",
    "2": "capital",
    "3": "capital+suburbs",
    "4": "big_cities",
    "5": "a_big_city",
    "9": "urban_areas",
}
PROPERTY_TYPES = {
    "A": "commercial_property",
    "B": "commercial_property_office_premises",
    "C": "commercial_property_retail_premises",
    "D": "office_and_retail",
    "G": "industrial_properties",
    "I": "agricultural_properties",
    "M": "land_for_commercial",
    "O": "rented_dwellings",
}
# Series in these units are price levels, which can't be averaged with indices.
CURRENCY_UNITS = ("USD", "AED", "PHP")

CURRENCY_BASKETS = {"B": "broad", "N": "narrow"}
