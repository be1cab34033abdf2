"""DuckDB SQL equivalents of the policy sheet jobs."""

HAS_VALID_DATE = (
    "coalesce(obs_year between 1000 and 9999 and obs_month between 1 and 12, false)"
)
_QUARTER = "'Q' || if(obs_month between 1 and 12, ((obs_month + 2) // 3)::varchar, '?')"
_QUARTER_END = "last_day(make_date(obs_year, (obs_month + 2) // 3 * 3, 1))"
_SUBCATEGORY_PATTERN = "'^(.+)_(hh|corp|gen|fx|fcd)$'"
_IS_MAIN_TOOL = f"policy_tool <> 'sum_17' and not regexp_matches(policy_tool, {_SUBCATEGORY_PATTERN})"
_MAIN_TOOLS = "ccb|conservation|capital|lvr|llp|lcg|loanr|lfc|ltv|dsti|tax|liquidity|ltd|lfx|rr|sifi|ot"
_SHEETS = ("tightening", "loosening")


def _fill_nulls_sql(sheet: str) -> str:
    return rf"""(
        select coalesce(columns('^(country|iso2|iso3)$'), '0') as "\1",
               coalesce(columns('^(ifscode|ae|emde|obs_year|obs_month)$'), 0) as "\1",
               coalesce(columns('^(.*)_[tl]$'), 0) as "\1"
        from policy_{sheet}
    )"""


def cells_of(sheet: str) -> str:
    """Build a subquery that fills a sheet's nulls and unpivots its count columns."""
    return f"""(
        select *, obs_year || '-' || {_QUARTER} as year_quarter
        from {_fill_nulls_sql(sheet)} unpivot (
            obs for policy_tool in (
                columns(* exclude (country, iso2, iso3, ifscode, ae, emde, obs_year, obs_month))
            )
        )
    )"""


def quarterly_panel_sql(sheet: str, extra_columns: str = "") -> str:
    """Build a query that aggregates a sheet by country, tool and quarter."""
    return f"""
        select country, iso2 as country_code, policy_tool, ae as advanced, emde as emerging,
               obs_year as "year", year_quarter, sum(obs)::bigint as obs_agg, max(obs) as obs_bin,
               {extra_columns}
        from {cells_of(sheet)}
        where {HAS_VALID_DATE} and policy_tool <> 'sum_17'
        group by all
    """


FILLED_SHEETS = " union all ".join(
    f"select '{sheet}' as sheet, * from {_fill_nulls_sql(sheet)}" for sheet in _SHEETS
)

SHEET_VALIDATION = " union all ".join(f"""
    select '{sheet}' as sheet, count(*) as n_rows, count(*) filter (not {HAS_VALID_DATE}) as n_bad_dates,
           count(*) - count(iso2) as n_null_codes,
           coalesce(sum(len(counts) - list_count(counts)), 0)::bigint as n_blank_cells,
           (
               select count(*) from (
                   select 1 from policy_{sheet}
                   where {HAS_VALID_DATE} and iso2 is not null
                   group by iso2, obs_year, obs_month
                   having count(*) > 1
               )
           ) as n_repeated_months,
           count(*) > 0 as is_valid
    from (select iso2, obs_year, obs_month, [*columns('_[tl]$')] as counts from policy_{sheet})
    """ for sheet in _SHEETS)

TOTAL_MISMATCHES = " union all ".join(f"""
    select *, stated_total - main_total as difference
    from (
        select '{sheet}' as sheet, iso2, obs_year, obs_month,
               coalesce(sum_17_{sheet[0]}, 0)::bigint as stated_total,
               coalesce(list_sum([*columns('^({_MAIN_TOOLS})_[tl]$')]), 0)::bigint as main_total
        from policy_{sheet}
    )
    where stated_total <> main_total
    """ for sheet in _SHEETS)

CALENDAR_KEYS = f"""
    select obs_year, obs_month, count(*) as n_rows, {_QUARTER} as quarter_label,
           if({HAS_VALID_DATE}, printf('%d-%02d', obs_year, obs_month), null) as year_month,
           if({HAS_VALID_DATE}, obs_year || '-' || {_QUARTER}, null) as year_quarter,
           if({HAS_VALID_DATE}, obs_year || {_QUARTER}, null) as year_quarter_compact,
           if({HAS_VALID_DATE}, {_QUARTER_END}, null) as quarter_end
    from policy_tightening
    group by obs_year, obs_month
"""

MONTHLY_TIGHTENINGS = f"""
    select country, iso2 as country_code, iso3 as country_code_iso3, ifscode as ifs_code,
           ae as advanced, emde as emerging, obs_year as "year", obs_month as "month",
           year_quarter, policy_tool, obs
    from {cells_of("tightening")}
"""

TIGHTENINGS_BY_SUBCATEGORY = rf"""
    select iso2, obs_year as "year", obs_month as "month",
           regexp_replace(policy_tool, {_SUBCATEGORY_PATTERN}, '\1') as policy_tool,
           nullif(regexp_extract(policy_tool, {_SUBCATEGORY_PATTERN}, 2), '') as subcategory,
           obs as obs_tightening
    from {cells_of("tightening")}
    where policy_tool <> 'sum_17'
"""

TIGHTENING_PANEL = quarterly_panel_sql("tightening")

LOOSENING_PANEL = quarterly_panel_sql("loosening", f"{_QUARTER_END} as quarter_end")

MAIN_TOOLS_PANEL = f"""
    select iso2, policy_tool, obs_year || {_QUARTER} as year_quarter,
           sum(obs)::bigint as obs_tightening_aggregated, max(obs) as obs_tightening_binary
    from {cells_of("tightening")}
    where {HAS_VALID_DATE} and {_IS_MAIN_TOOL}
    group by all
"""


def _main_tool_totals_sql(sheet: str) -> str:
    return f"""(
        select iso2 as country_code, year_quarter, sum(obs)::bigint as {sheet}s
        from {cells_of(sheet)}
        where {HAS_VALID_DATE} and {_IS_MAIN_TOOL}
        group by all
    )"""


NET_STANCE = f"""
    select *, coalesce(tightenings, 0) - coalesce(loosenings, 0) as net_stance
    from {_main_tool_totals_sql("tightening")}
    full join {_main_tool_totals_sql("loosening")} using (country_code, year_quarter)
"""

ACTIVITY_BY_GROUP = f"""
    select region, classification, obs_year as "year",
           coalesce(sum(list_sum(counts)), 0)::bigint as tightenings,
           count(distinct iso2) as n_countries,
           count(distinct iso2) filter (list_max(counts) > 0) as n_active_countries
    from (
        select iso2, obs_year, [*columns('^({_MAIN_TOOLS})_t$')] as counts
        from policy_tightening where {HAS_VALID_DATE}
    )
    join (select distinct iso2, region, classification from country_scope) using (iso2)
    where region is not null and classification is not null
    group by all
"""

COVERED_COUNTRIES = f"""
    select distinct iso2 as country_code, country_name, classification, region
    from country_scope
    where iso2 in (select coalesce(iso2, '0') from policy_tightening where {HAS_VALID_DATE})
"""
