"""DuckDB reference queries for the sample and data quality jobs."""

INDICATORS = "crg, crnf, dsr, rpp, cpp, reer, cbpol"
_NUMERIC_COLUMNS = f"policy_intensity, policy_binary, {INDICATORS}"
_VARIABLES = f"""
    {_NUMERIC_COLUMNS}, country_code, period, country_name, income_level, region, eu_member, g20_member,
    policy_tool, advanced_economy, emerging_economy
"""


def _format_per_column(template: str, columns: str, separator: str = ", ") -> str:
    return separator.join(template.format(name.strip()) for name in columns.split(","))


PANEL = f"""(
    select * replace ({_format_per_column("if(isnan({0}), null, {0}) as {0}", _NUMERIC_COLUMNS)}) from analysis_panel
)"""

_N_MISSING = _format_per_column("({0} is null)::int", _VARIABLES, " + ")
_IN_RANGE = "period between '1990-Q1' and '2023-Q4'"
_IS_COMPLETE_CASE = _format_per_column(
    "{0} is not null", f"country_code, period, {_NUMERIC_COLUMNS}", " and "
)
_MODEL_ROWS = f"(from {PANEL} where {_IS_COMPLETE_CASE})"


def sample_sql(table: str, period_filter: str = _IN_RANGE) -> str:
    """Build a query that applies the three sample filters to a table of analysis variables."""
    return f"""
        select {_VARIABLES}
        from {table}
        where {period_filter} and country_code is not null
        qualify count(*) over (partition by country_code) >= 8 and {_N_MISSING} <= 5
    """


def correlations_sql(table: str) -> str:
    """Build a query for pairwise-complete correlations, with the earlier indicator's index."""
    indicators = INDICATORS.split(", ")
    return " union all ".join(
        f"""
        select '{later}' as row_indicator, '{earlier}' as column_indicator, {j} as earlier_no,
               count(*) as n_pairs,
               if(min({later}) < max({later}) and min({earlier}) < max({earlier}),
                  corr({later}, {earlier}), null) as correlation
        from {table}
        where {later} is not null and {earlier} is not null
        """
        for i, later in enumerate(indicators)
        for j, earlier in enumerate(indicators[:i])
    )


def _missing_cells_sql(table: str, group_by: str) -> str:
    return f"""(
        from (select {group_by} as group_key, {_format_per_column("{0} is null as {0}", _VARIABLES)} from {table})
        unpivot (is_missing for column_name in ({_VARIABLES}))
    )"""


def _coverage_sql(group_by: str) -> str:
    return f"""
        select group_key as {group_by}, column_name, count(*) as n_rows,
               avg((not is_missing)::int) as coverage
        from {_missing_cells_sql(PANEL, group_by)}
        where group_key is not null
        group by all
    """


ANALYSIS_SAMPLE = sample_sql(PANEL)

SAMPLE_WITHOUT_1990 = sample_sql(PANEL, "period between '1990Q1' and '2023Q4'")

FILTER_FUNNEL = f"""
    select country_code, count(*) as n_rows, count(*) filter ({_IN_RANGE}) as n_in_range,
           if(n_in_range >= 8 and country_code is not null, n_in_range, 0) as n_enough,
           if(n_enough > 0, count(*) filter ({_IN_RANGE} and {_N_MISSING} <= 5), 0) as n_kept
    from {PANEL}
    group by country_code
"""

PERIOD_RANGE_COMPARISON = r"""
    select period, count(*) as n_rows,
           coalesce(period between '1990Q1' and '2023Q4', false) as kept_as_text,
           coalesce(
               regexp_full_match(period, '\d{4}-?Q[1-4]')
               and try_cast(period[:4] as int) between 1990 and 2023,
               false
           ) as kept_by_calendar
    from analysis_panel
    group by period
"""

PANEL_SUMMARY = f"""
    select count(*) as n_rows, 19 as n_columns, min(period) as first_period,
           max(period) as last_period, count(distinct country_code) as n_countries,
           coalesce(sum({_N_MISSING}), 0)::bigint as n_missing_cells,
           count(*) filter ({_N_MISSING} = 0) as n_complete_rows,
           2 as n_outcomes, 7 as n_indicators, count(*) > 0 as is_valid
    from {PANEL}
"""

MISSING_VALUES = f"""
    select column_name, count(*) filter (is_missing) as missing_count, count(*) as total_rows,
           100 * missing_count / total_rows as missing_pct,
           row_number() over (order by missing_count desc, column_name)::int as missing_rank
    from {_missing_cells_sql(PANEL, "0")}
    group by column_name
"""

COVERAGE_BY_PERIOD = _coverage_sql("period")

COVERAGE_MATRIX = (
    f"pivot ({COVERAGE_BY_PERIOD}) on period using max(coverage) group by column_name"
)

COVERAGE_BY_COUNTRY = _coverage_sql("country_code")

_BAND = """
    200 * (rank() over (order by country_code nulls first, period nulls first) - 1)
    // count(*) over ()
"""

MISSINGNESS_BANDS = f"""
    select group_key::int as band, column_name, count(*) as n_rows,
           count(*) filter (is_missing) as n_missing
    from {_missing_cells_sql(f"(select *, {_BAND} as band from {PANEL})", "band")}
    group by all
"""

INDICATOR_OUTLIERS = f"""
    select country_code, period, policy_tool, indicator, obs_value,
           (obs_value - avg(obs_value) over alike) / nullif(stddev_pop(obs_value) over alike, 0)
               as z_score
    from {PANEL} unpivot (obs_value for indicator in ({INDICATORS}))
    window alike as (partition by indicator)
    qualify abs(z_score) > 3
"""

_Z_SCORE = (
    "({0} - avg({0}) over ()) / coalesce(nullif(stddev_pop({0}) over (), 0), 1) as {0}"
)

STANDARDIZED_ROWS = f"""
    select country_code, period, policy_tool, policy_binary, policy_intensity,
           {_format_per_column(_Z_SCORE, INDICATORS)}
    from {_MODEL_ROWS}
"""

COLLINEARITY = f"""
    with complete as {_MODEL_ROWS},
    closest as (
        from ({correlations_sql("complete")})
        where correlation is not null
        qualify row_number() over (
            partition by row_indicator order by abs(correlation) desc, earlier_no
        ) = 1
    )
    select indicator, indicator_no::int as indicator_no, column_indicator as closest_earlier,
           correlation, coalesce(abs(correlation) <= 0.8, true) as kept
    from unnest(string_split('{INDICATORS}', ', ')) with ordinality as t (indicator, indicator_no)
    left join closest on indicator = row_indicator
"""

SEPARATION = f"""
    select country_code, indicator,
           min(x) filter (policy_binary = 1) as min_active,
           max(x) filter (policy_binary = 1) as max_active,
           min(x) filter (policy_binary = 0) as min_inactive,
           max(x) filter (policy_binary = 0) as max_inactive,
           coalesce(min_active <= max_inactive and min_inactive <= max_active, false) as kept
    from {_MODEL_ROWS} unpivot (x for indicator in ({INDICATORS}))
    group by grouping sets ((country_code, indicator), (indicator))
"""

DESIGN_MATRIX_SUMS = f"""
    with numbered as (
        select *, 1::double as const, dense_rank() over (order by period) as period_no
        from ({STANDARDIZED_ROWS})
    ),
    entries as (
        select term, list_position(string_split('const, {INDICATORS}', ', '), term) - 1 as term_no,
               x, policy_binary, policy_intensity
        from numbered unpivot (x for term in (const, {INDICATORS}))
        union all
        select 'year_' || period, 6 + period_no, 1, policy_binary, policy_intensity
        from numbered where period_no > 1
    )
    select term, term_no::int as term_no, sum(x * x) as sum_squares,
           sum(x * (policy_binary > 0)::int) as dot_binary,
           sum(x * trunc(policy_intensity)) as dot_count
    from entries
    group by all
"""
