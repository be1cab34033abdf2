"""DuckDB SQL equivalents of the indicator panel and merge jobs."""

from panelwright.jobs.sources_sql import NUMBER_OR_ZERO, PROPERTY_TYPE

_IS_MONTH = r"regexp_full_match(time_period, '\d{4}-(0[1-9]|1[0-2])')"
_QUARTER = "time_period[:4] || '-Q' || (try_cast(time_period[6:] as int) + 2) // 3"


def _source_rows_sql(table: str, country_col: str) -> str:
    return f"""(
        select *, {country_col} as country, {NUMBER_OR_ZERO} as number
        from {table}
        where {country_col} is not null and time_period is not null
    )"""


def policy_rate_panel_sql(table: str) -> str:
    """Build the policy rate panel query for any table with the source schema."""
    return f"""
        select country, {_QUARTER} as year_quarter, max(number) as quarterly_max
        from {_source_rows_sql(table, "ref_area")}
        where freq = 'M' and obs_status is distinct from 'M' and {_IS_MONTH}
        group by all
    """


CREDIT_GAP_PANEL = f"""
    select country, time_period as year_quarter,
           max(number) filter (cg_dtype = 'A') as actual,
           max(number) filter (cg_dtype = 'C') as trend_actual,
           max(number) filter (cg_dtype = 'B') as trend_hp_filter
    from {_source_rows_sql("credit_gap", "borrowers_cty")}
    group by all
"""

TOTAL_CREDIT_PANEL = rf"""
    with by_lender as (
        select country, time_period as year_quarter, tc_lenders,
               max(number) filter (tc_borrowers = 'G') as of_general_government,
               max(number) filter (tc_borrowers = 'H') as of_households_and_npishs,
               max(number) filter (tc_borrowers = 'N') as of_non_financial_corporations,
               max(number) filter (tc_borrowers = 'C') as of_non_financial_sector,
               max(number) filter (tc_borrowers = 'P') as of_private_non_financial_sector
        from {_source_rows_sql("total_credit", "borrowers_cty")}
        where unit_type = '770' and valuation = 'M' and tc_adjust = 'A'
        group by all
    )
    from (
        select country, year_quarter, columns('^of_(.*)') as "\1_all_sector"
        from by_lender where tc_lenders = 'A'
    )
    full join (
        select country, year_quarter, columns('^of_(.*)') as "\1_domestic_banks"
        from by_lender where tc_lenders = 'B'
    ) using (country, year_quarter)
"""

DEBT_SERVICE_PANEL = f"""
    select country, time_period as year_quarter,
           max(number) filter (dsr_borrowers = 'H') as households_and_npishs,
           max(number) filter (dsr_borrowers = 'N') as non_financial_corporations,
           max(number) filter (dsr_borrowers = 'P') as private_non_financial_sector
    from {_source_rows_sql("debt_service_ratio", "borrowers_cty")}
    group by all
"""

RESIDENTIAL_PRICE_PANEL = f"""
    select country, time_period as year_quarter,
           max(number) filter (unit_measure = '628') as index_vs_2010,
           max(number) filter (unit_measure = '771') as yoy_changes_pct
    from {_source_rows_sql("residential_property_price", "ref_area")}
    where value_type = 'R'
    group by all
"""

COMMERCIAL_INDEX_ROWS = f"""(
    from {_source_rows_sql("commercial_property_price", "ref_area")}
    where freq = 'Q' and coalesce(unit_measure, '') not in ('USD', 'AED', 'PHP')
)"""

COMMERCIAL_PRICE_PANEL = f"""
    select country, time_period as year_quarter, avg(number) as average_index
    from {COMMERCIAL_INDEX_ROWS}
    group by all
"""

COMMERCIAL_PRICES_BY_TYPE = f"""
    select country, {PROPERTY_TYPE} as real_estate_type, time_period as year_quarter,
           count(*) as n_rows, avg(number) as average_index
    from {COMMERCIAL_INDEX_ROWS}
    where re_type is not null
    group by all
"""

EXCHANGE_RATE_PANEL = f"""
    select country, {_QUARTER} as year_quarter,
           avg(number) filter (eer_type = 'N') as nominal,
           avg(number) filter (eer_type = 'R') as "real"
    from (
        select distinct country, time_period, eer_type, number
        from {_source_rows_sql("effective_exchange_rate", "ref_area")}
        where freq = 'M' and eer_basket = 'B' and {_IS_MONTH}
    )
    group by all
"""

POLICY_RATE_PANEL = policy_rate_panel_sql("central_bank_policy_rate")

CELLS_WITH_NEW_CODES = " union all ".join(
    f"""
    select '{name}' as dataset, *, false as is_new
    from ({panel_sql})
    unpivot (obs_value for column_name in (columns(* exclude (country, year_quarter))))
    union all
    select '{name}', country, {quarter_expr}, code, avg(number), true
    from (
        select distinct country, time_period, {code_expr} as code, number
        from {_source_rows_sql(name, country_col)}
        where {new_code_filter}
    )
    group by 2, 3, 4
    """
    for name, panel_sql, country_col, quarter_expr, code_expr, new_code_filter in (
        (
            *("total_credit", TOTAL_CREDIT_PANEL, "borrowers_cty", "time_period"),
            "tc_borrowers || if(tc_lenders = 'A', '_all_sector', '_domestic_banks')",
            """tc_borrowers not in ('G', 'H', 'N', 'C', 'P') and tc_lenders in ('A', 'B')
               and unit_type = '770' and valuation = 'M' and tc_adjust = 'A' """,
        ),
        (
            *("debt_service_ratio", DEBT_SERVICE_PANEL, "borrowers_cty", "time_period"),
            "dsr_borrowers",
            "dsr_borrowers not in ('H', 'N', 'P')",
        ),
        (
            *(
                "residential_property_price",
                RESIDENTIAL_PRICE_PANEL,
                "ref_area",
                "time_period",
            ),
            "unit_measure",
            "unit_measure not in ('628', '771') and value_type = 'R'",
        ),
        (
            *("effective_exchange_rate", EXCHANGE_RATE_PANEL, "ref_area", _QUARTER),
            "eer_type",
            f"eer_type not in ('N', 'R') and freq = 'M' and eer_basket = 'B' and {_IS_MONTH}",
        ),
    )
)

_PANELS = {
    "credit_gap": CREDIT_GAP_PANEL,
    "total_credit": TOTAL_CREDIT_PANEL,
    "debt_service_ratio": DEBT_SERVICE_PANEL,
    "residential_property_price": RESIDENTIAL_PRICE_PANEL,
    "commercial_property_price": COMMERCIAL_PRICE_PANEL,
    "effective_exchange_rate": EXCHANGE_RATE_PANEL,
    "central_bank_policy_rate": POLICY_RATE_PANEL,
}


def _merged(join_type: str, *names: str) -> str:
    first_panel, *other_panels = (rf"""(
            select country as country_code, year_quarter,
                   columns(* exclude (country, year_quarter)) as "{name}_\0"
            from ({_PANELS[name]})
        )""" for name in names)
    joins = "".join(
        f" {join_type} join {panel_sql} using (country_code, year_quarter)"
        for panel_sql in other_panels
    )
    return f"select * from {first_panel}{joins}"


MERGED_INDICATORS = _merged("full", *_PANELS)

BALANCED_INDICATORS = _merged("inner", *_PANELS)

ANCHORED_INDICATORS = " union all ".join(f"""
    select '{join_type}' as merge_mode, *
    from ({_merged(join_type, "credit_gap", "debt_service_ratio", "central_bank_policy_rate")})
    """ for join_type in ("left", "right"))

PANEL_COLUMN_TOTALS = " union all ".join(f"""
    select '{name}' as dataset, column_name, count(*) as n_rows, count(cell) as n_filled,
           sum(cell) as value_sum
    from ({panel_sql}) unpivot include nulls (
        cell for column_name in (columns(* exclude (country, year_quarter)))
    )
    group by all
    """ for name, panel_sql in _PANELS.items())

DISCOVERED_CODE_TOTALS = f"""
    with cells as (
        select distinct country, time_period, number,
               case cg_dtype when 'A' then 'actual' when 'B' then 'trend_hp_filter'
                   when 'C' then 'trend_actual' else cg_dtype
               end as column_name
        from {_source_rows_sql("credit_gap", "borrowers_cty")}
        where cg_dtype is not null
    )
    select column_name, row_number() over (order by column_name)::int as column_no,
           (select count(distinct (country, time_period)) from cells) as n_rows,
           count(*) as n_filled, sum(number) as value_sum
    from cells
    group by column_name
"""
