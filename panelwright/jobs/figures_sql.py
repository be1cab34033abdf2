"""DuckDB reference queries for the descriptive statistics jobs."""

from panelwright.jobs.sample_sql import INDICATORS, PANEL, correlations_sql

_UNPIVOTED_INDICATORS = f"(from {PANEL} unpivot (x for indicator in ({INDICATORS})))"

POLICY_TRENDS = f"""
    select period, count(policy_binary) as total_obs,
           coalesce(sum(policy_binary), 0) as activations,
           round_even(avg(policy_binary) * 10000, 0) / 10000 as activation_rate,
           100 * activation_rate as rate_pct,
           round_even(avg(policy_intensity) * 10000, 0) / 10000 as avg_intensity,
           case period[:4] when '1997' then 'Asian Crisis' when '2008' then '2008 Crisis'
               when '2020' then 'COVID-19'
           end as crisis
    from {PANEL}
    where period is not null
    group by period
"""

INDICATOR_CORRELATIONS = f"""
    with panel as {PANEL}
    select * exclude (earlier_no) from ({correlations_sql("panel")})
"""

INDICATOR_HISTOGRAMS = f"""
    with classed as (
        select indicator, policy_binary::int as outcome, x
        from {_UNPIVOTED_INDICATORS} where policy_binary in (0, 1)
    ),
    ranges as (
        select indicator, outcome, count(*) as total,
               min(x) - if(min(x) = max(x), 0.5, 0) as lo,
               max(x) + if(min(x) = max(x), 0.5, 0) as hi
        from classed group by all
    ),
    counts as (
        select indicator, outcome, least(floor((x - lo) / (hi - lo) * 30), 29)::int as bin_no,
               count(*) as n
        from classed join ranges using (indicator, outcome)
        group by all
    )
    select indicator, upper(indicator[1]) || indicator[2:] as display_name, outcome, bin_no,
           lo + bin_no * width as bin_low, bin_low + width as bin_high,
           coalesce(n, 0) as n_values, n_values / (total * width) as density
    from (select *, (hi - lo) / 30 as width, unnest(range(30))::int as bin_no from ranges)
    left join counts using (indicator, outcome, bin_no)
"""

INDICATOR_PROFILES = f"""
    select policy_tool, indicator, policy_binary::int as outcome, count(*) as n_values,
           count(distinct country_code) as n_countries, avg(x) as mean_value,
           min(x) as min_value, max(x) as max_value
    from {_UNPIVOTED_INDICATORS}
    where policy_tool is not null and policy_binary in (0, 1)
    group by all
"""

INDICATOR_ROC_CURVES = f"""
    select indicator, row_number() over falling as point_no, x as threshold,
           (sum(active) over falling)::bigint as true_positives,
           (sum(inactive) over falling)::bigint as false_positives,
           sum(active) over falling / nullif(sum(active) over whole, 0) as tpr,
           sum(inactive) over falling / nullif(sum(inactive) over whole, 0) as fpr
    from (
        select indicator, x, count(*) filter (policy_binary > 0) as active,
               count(*) filter (policy_binary <= 0) as inactive
        from {_UNPIVOTED_INDICATORS}
        where policy_binary is not null
        group by all
    )
    window whole as (partition by indicator), falling as (partition by indicator order by x desc)
"""


def _auc_sql(group_columns: str) -> str:
    """Build a query for the AUC per group, using the Mann-Whitney statistic with mid-ranks."""
    return f"""
        select {group_columns}, count(*) filter (active) as n_active,
               count(*) filter (not active) as n_inactive,
               (sum(mid_rank) filter (active) - n_active * (n_active + 1) / 2)
                   / nullif(n_active * n_inactive, 0) as auc
        from (
            select *, policy_binary > 0 as active,
                   rank() over (partition by {group_columns} order by x)
                       + (count(*) over (partition by {group_columns}, x) - 1) / 2 as mid_rank
            from {_UNPIVOTED_INDICATORS}
            where policy_binary is not null
        )
        group by {group_columns}
    """


INDICATOR_AUC = _auc_sql("indicator")

INDICATOR_AUC_BY_TOOL = f"""
    select * from ({_auc_sql("policy_tool, indicator")}) where policy_tool is not null
"""
