"""DuckDB reference queries for the download jobs."""

from panelwright.jobs.indicators_sql import POLICY_RATE_PANEL, policy_rate_panel_sql
from panelwright.jobs.sources_sql import NUMBER, NUMBER_OR_ZERO
from panelwright.plans.downloads import RECORD_COLUMNS

_FIELDS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(header, '{name.upper()}')], '') as {name}"
    for name in RECORD_COLUMNS
)

_PARSED_DOWNLOADS_CTE = rf"""
    with documents as (
        select download_id,
               [
                   line
                   for line in regexp_split_to_array(
                       regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n'
                   )
                   if line <> ''
               ] as lines
        from source_downloads
    ),
    lines as (
        select download_id, line_no,
               [
                   if(field like '"%"', replace(field[2:-2], '""', '"'), field)
                   for field in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               ] as fields
        from (
            select download_id, unnest(lines) as line, generate_subscripts(lines, 1) as line_no
            from documents
        )
    ),
    headers as (select download_id, fields as header from lines where line_no = 1),
    records as (
        select download_id, row_number() over (partition by download_id order by line_no)::int
                   as record_no,
               {_FIELDS_BY_HEADER}
        from lines join headers using (download_id)
        where line_no > 1 and len(fields) = len(header)
    ),
    report as (
        select download_id, dataset,
               case
                   when '' in (coalesce(dataset, ''), coalesce(url, ''), coalesce(filename, ''))
                       then 'bad_entry'
                   when http_status is distinct from 200 then 'fetch_failed'
                   when n is null then 'empty'
                   when len(header) < 3 then 'too_few_columns'
                   when not list_has_all(header, ['TIME_PERIOD', 'OBS_VALUE'])
                       then 'missing_columns'
                   when n_numbers = 0 then 'no_numbers'
                   else 'ok'
               end as status,
               coalesce(n, 0) as n_records,
               greatest(len(lines) - 1, 0) - coalesce(n, 0) as n_bad_lines
        from source_downloads
        join documents using (download_id)
        left join headers using (download_id)
        left join (
            select download_id, count(*) as n, count({NUMBER}) as n_numbers
            from records group by all
        ) using (download_id)
    ),
    revisions as (
        select records.*, report.dataset, fetched_at
        from records join report using (download_id) join source_downloads using (download_id)
        where status = 'ok'
    )
"""

_NEWEST_FIRST = "order by fetched_at desc, download_id desc, record_no desc"

DOWNLOAD_STATUSES = f"{_PARSED_DOWNLOADS_CTE} select * from report"

DOWNLOAD_RECORDS = f"""
    {_PARSED_DOWNLOADS_CTE}
    select download_id, record_no, dataset, records.* exclude (download_id, record_no)
    from records join source_downloads using (download_id)
    where http_status = 200
"""

REVISED_CREDIT_GAP = f"""
    {_PARSED_DOWNLOADS_CTE},
    newest as (
        select borrowers_cty, cg_dtype, time_period, {NUMBER_OR_ZERO} as revised, download_id
        from revisions
        where dataset = 'credit_gap'
        qualify row_number() over (
            partition by borrowers_cty, cg_dtype, time_period {_NEWEST_FIRST}
        ) = 1
    ),
    stored as (
        select distinct borrowers_cty, cg_dtype, time_period, {NUMBER_OR_ZERO} as original
        from credit_gap
    )
    select borrowers_cty, cg_dtype, time_period, coalesce(revised, original) as obs_value,
           download_id,
           case when revised is null then 'kept' when original is null then 'inserted'
               else 'updated'
           end as change_type
    from stored full join newest using (borrowers_cty, cg_dtype, time_period)
    where borrowers_cty is not null and cg_dtype is not null and time_period is not null
"""

REVISED_POLICY_RATE_PANEL = f"""
    {_PARSED_DOWNLOADS_CTE},
    newest as (
        select freq, ref_area, time_period, obs_value, obs_status
        from revisions
        where dataset = 'central_bank_policy_rate'
        qualify row_number() over (partition by freq, ref_area, time_period {_NEWEST_FIRST}) = 1
    ),
    revised as (
        from newest
        union all by name
        from central_bank_policy_rate anti join newest using (freq, ref_area, time_period)
    )
    select country, year_quarter, after.quarterly_max, before.quarterly_max as previous_max
    from ({policy_rate_panel_sql("revised")}) after
    left join ({POLICY_RATE_PANEL}) before using (country, year_quarter)
"""
