"""DuckDB reference queries for the source jobs, and SQL fragments shared with other queries."""

NUMBER = r"""
    case when regexp_full_match(obs_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         then try_cast(trim(obs_value) as double) end
"""
NUMBER_OR_ZERO = f"coalesce({NUMBER}, 0)"

# Each source's country column and code columns.
_SOURCES = {
    "credit_gap": ("borrowers_cty", "cg_dtype"),
    "total_credit": (
        "borrowers_cty",
        "tc_borrowers, tc_lenders, valuation, unit_type, tc_adjust",
    ),
    "debt_service_ratio": ("borrowers_cty", "dsr_borrowers"),
    "residential_property_price": ("ref_area", "value_type, unit_measure"),
    "commercial_property_price": (
        "ref_area",
        "freq, covered_area, re_type, compiling_org, priced_unit, unit_measure",
    ),
    "effective_exchange_rate": ("ref_area", "freq, eer_type, eer_basket"),
    "central_bank_policy_rate": ("ref_area", "freq"),
}

_ALL_ROWS = " union all by name ".join(
    f"select '{name}' as dataset, {country_col} as country, [{code_cols}] as codes, * from {name}"
    for name, (country_col, code_cols) in _SOURCES.items()
)
_SERIES_KEY = "array_to_string([coalesce(code, '') for code in codes], '.')"

PROPERTY_TYPE = """
    case re_type
        when 'A' then 'commercial_property'
        when 'B' then 'commercial_property_office_premises'
        when 'C' then 'commercial_property_retail_premises'
        when 'D' then 'office_and_retail'
        when 'G' then 'industrial_properties'
        when 'I' then 'agricultural_properties'
        when 'M' then 'land_for_commercial'
        when 'O' then 'rented_dwellings'
        else re_type
    end
"""

SOURCE_VALIDATION = " union all ".join(f"""
    select '{name}' as dataset, n_rows, n_columns, n_numeric, has_required,
           n_numeric > 0 and n_columns >= 3 and has_required as is_valid
    from (select count(*) as n_rows, count({NUMBER}) as n_numeric from {name})
    positional join (
        select count(*)::int as n_columns,
               count(*) filter (column_name in ('time_period', 'obs_value')) = 2 as has_required
        from (describe {name})
    )
    """ for name in _SOURCES)

SOURCE_PREVIEW = f"""
    select dataset,
           row_number() over (
               partition by dataset
               order by country nulls last, time_period nulls last, obs_value nulls last
           )::int as row_no,
           country, time_period, obs_value
    from ({_ALL_ROWS})
    qualify row_no <= 5
"""

VALUE_COERCION = f"""
    select dataset, country, count(*) as n_rows, count(number) as n_numeric,
           count(*) filter (obs_value is null) as n_null,
           count(*) filter (obs_value is not null and number is null) as n_unreadable,
           avg(number) as mean_numeric, avg(coalesce(number, 0)) as mean_filled
    from (select *, {NUMBER} as number from ({_ALL_ROWS}))
    group by all
"""

REPEATED_OBSERVATIONS = f"""
    select dataset, country, {_SERIES_KEY} as series_key, time_period, count(*) as n_rows,
           count(distinct [obs_value]) as n_values
    from ({_ALL_ROWS})
    where country is not null and time_period is not null
    group by all
    having count(*) > 1
"""

EXACT_CARDINALITY = f"""
    select dataset, count(*) as n_rows, count(distinct country) as n_countries,
           count(distinct (country, codes)) as n_series,
           count(distinct (country, time_period)) as n_country_periods
    from ({_ALL_ROWS})
    where country is not null and time_period is not null
    group by all
"""

STACKED_OBSERVATIONS = f"""
    select dataset, country, {_SERIES_KEY} as series_key, freq, time_period,
           {NUMBER} as obs_value, obs_status
    from ({_ALL_ROWS})
"""

DECODED_TOTAL_CREDIT = f"""
    select borrowers_cty as country,
           case tc_borrowers
               when 'G' then 'general_government'
               when 'H' then 'households_and_npishs'
               when 'C' then 'non_financial_sector'
               when 'N' then 'non_financial_corporations'
               when 'P' then 'private_non_financial_sector'
               else tc_borrowers
           end as borrowing_sector,
           case tc_lenders when 'A' then 'all_sectors' when 'B' then 'domestic_banks'
               else tc_lenders
           end as lending_sector,
           case valuation when 'M' then 'market_value' when 'N' then 'nominal_value'
               else valuation
           end as valuation_method,
           case unit_type when '770' then 'pct_of_gdp' when '799' then 'pct_of_gdp_ppp'
               when 'USD' then 'usd' when 'XDC' then 'domestic_currency'
               else unit_type
           end as unit_type,
           case tc_adjust when 'A' then 'adjusted_for_break' when 'U' then 'unadjusted'
               else tc_adjust
           end as adjustment,
           time_period as year_quarter, {NUMBER_OR_ZERO} as obs_value
    from total_credit
"""

DECODED_COMMERCIAL_PRICES = f"""
    select ref_area as country, freq,
           case covered_area when '0' then 'whole_country' when '2' then 'capital'
               when '3' then 'capital+suburbs' when '4' then 'big_cities'
               when '5' then 'a_big_city' when '9' then 'urban_areas'
               else covered_area
           end as covered_area,
           {PROPERTY_TYPE} as real_estate_type, compiling_org, priced_unit, unit_measure,
           time_period, {NUMBER_OR_ZERO} as obs_value
    from commercial_property_price
"""

CREDIT_TREND_SERIES = f"""
    select borrowers_cty, time_period, {NUMBER} as obs_value from credit_gap where cg_dtype = 'B'
"""

NON_FINANCIAL_CREDIT = f"""
    select borrowers_cty, time_period, {NUMBER} as obs_value
    from total_credit
    where unit_type = '770' and tc_borrowers = 'C'
"""

SCOPED_OBSERVATIONS = """
    select ref_area as country_code, freq, covered_area, re_type, compiling_org, unit_measure,
           time_period, obs_value, iso2, country_name, classification, region, eu_member, g20_member
    from commercial_property_price join country_scope on ref_area = iso2
"""
