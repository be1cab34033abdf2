"""DuckDB reference queries for the study's datasets."""

from panelwright.jobs.downloads_sql import DOWNLOAD_RECORDS, DOWNLOAD_STATUSES
from panelwright.jobs.indicators_sql import MERGED_INDICATORS
from panelwright.jobs.policy_sql import LOOSENING_PANEL, TIGHTENING_PANEL
from panelwright.jobs.sample_sql import sample_sql
from panelwright.sources.schemas import SOURCES

MERGED_DATASET = f"""
    select *
    from ({TIGHTENING_PANEL}) left join ({MERGED_INDICATORS}) using (country_code, year_quarter)
"""

MERGED_DATASET_QUALITY = f"""
    select case when quarter_key is not null then 'quarter'
               when country_key is not null then 'country' else 'all'
           end as level,
           coalesce(quarter_key, country_key, 'all') as group_value, column_name,
           count(*) as n_rows, count(*) filter (is_missing) as n_missing,
           1 - n_missing / n_rows as coverage
    from (
        select year_quarter as quarter_key, country as country_key, columns(*) is null
        from ({MERGED_DATASET})
    ) unpivot (is_missing for column_name in (columns(* exclude (quarter_key, country_key))))
    group by column_name, grouping sets ((), (quarter_key), (country_key))
"""

FINAL_DATASET = f"""
    select merged.*, iso2, country_name, classification, region, eu_member, g20_member
    from ({MERGED_DATASET}) merged join country_scope on country_code = iso2
"""

LOOSENING_DATASET = f"""
    select * exclude (quarter_end)
    from ({LOOSENING_PANEL})
    left join ({MERGED_INDICATORS}) using (country_code, year_quarter)
    join (
        select iso2, country_name, classification, region, eu_member, g20_member from country_scope
    ) on country_code = iso2
"""

DATASET_OF_LISTED_COUNTRIES = f"""
    from ({MERGED_DATASET}) join (
        values ('QZ', 'Quazel, Republic of', 'AE', 'Northreach', true, true),
               ('NA', 'São Nalu', 'EMDE', 'Amber Coast & Isles', false, true),
               ('NO', 'Norvel', 'AE', 'Höhenland', false, false)
    ) listed (iso2, country_name, classification, region, eu_member, g20_member)
    on country_code = iso2
"""


def _revised_source_cte(name: str) -> str:
    keys = [*SOURCES[name].series, "time_period"]
    columns = ", ".join(
        column for column in SOURCES[name].schema.names if column != "obs_comment"
    )
    join_condition = " and ".join(
        f"stored.{key} is not distinct from newer.{key}" for key in keys
    )
    return f"""{name} as (
        select {columns}
        from main.{name} as stored
        anti join (from releases where dataset = '{name}') newer on {join_condition}
        union all
        select {columns}
        from releases
        where dataset = '{name}'
        qualify row_number() over (
            partition by {", ".join(keys)}
            order by fetched_at desc, download_id desc, record_no desc) = 1
    )"""


REVISED_DATASET = f"""
    with releases as (
        from ({DOWNLOAD_RECORDS})
        join (select download_id, fetched_at from source_downloads) using (download_id)
        semi join (from ({DOWNLOAD_STATUSES}) where status = 'ok') using (download_id)
    ), {", ".join(map(_revised_source_cte, SOURCES))}
    {FINAL_DATASET}
"""

_VARIABLES = f"""(
    select obs_agg::double as policy_intensity, obs_bin::double as policy_binary,
           credit_gap_trend_hp_filter as crg,
           total_credit_private_non_financial_sector_all_sector as crnf,
           debt_service_ratio_private_non_financial_sector as dsr,
           residential_property_price_yoy_changes_pct as rpp,
           commercial_property_price_average_index as cpp,
           effective_exchange_rate_real as reer,
           central_bank_policy_rate_quarterly_max as cbpol,
           country_code, year_quarter as period, country_name, classification as income_level,
           region, eu_member, g20_member, policy_tool,
           advanced as advanced_economy, emerging as emerging_economy
    from ({FINAL_DATASET})
)"""

SAMPLE_FROM_SOURCES = sample_sql(_VARIABLES)
