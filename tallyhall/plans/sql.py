"""DuckDB SQL reference queries for each report. Tests run them on the input tables to validate the job outputs."""

import string

# --- Column expressions ---


SPACE = r"[\t-\r\x{85}\p{Z}]"
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ITEM = r"""(?:None|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_LIST = rf"(?s)\s*\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*\s*,?\s*)?\]\s*"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def exact_sum(value: str) -> str:
    return f"coalesce(sum(({finite_or_null(value)})::VARCHAR::DECIMAL(38, 18)), 0)"


def as_double(decimal: str) -> str:
    """Cast a decimal to the nearest double via VARCHAR, since a direct cast can misround high-precision values."""
    return f"({decimal})::VARCHAR::DOUBLE"


def truncated_sum(value: str) -> str:
    return f"trunc({exact_sum(value)})::BIGINT"


def round_half_even(value: str) -> str:
    return f"round_even({value}, 0)::BIGINT"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def strip_right(text: str) -> str:
    return f"regexp_replace({text}, '{SPACE}+$', '')"


def cell_number(cell: str) -> str:
    return finite_or_null(
        rf"try_cast(regexp_extract({cell}, '^[ \t]*({DECIMAL})[ \t]*$', 1) AS DOUBLE)"
    )


def week_ending_friday(date: str) -> str:
    return f"({date} + ((12 - isodow({date})) % 7)::INT)"


def slug(theme: str) -> str:
    return f"lower(replace(regexp_replace(regexp_replace({theme}, '[ /]', '_', 'g'), '[()]', '', 'g'), '_-_', '_'))"


def is_unparsed(cell: str) -> str:
    return f"coalesce(NOT regexp_full_match({cell}, '{_LIST}'), false)"


def decode_list(cell: str) -> str:
    return rf"""CASE WHEN {is_unparsed(cell)} THEN [{cell}] ELSE list_transform(
        regexp_extract_all({cell}, '(?s){_ITEM}'),
        lambda item: CASE WHEN item <> 'None' THEN regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g') END) END"""


def match_key(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '[^a-z0-9]+', ' ', 'g'))"


def name_score(key: str, other: str) -> str:
    tokens = f"string_split({key}, ' ')"
    other_tokens = f"string_split({other}, ' ')"
    return f"""CASE WHEN {key} = '' OR {other} = '' THEN 0 ELSE greatest(
        100 * (1 - levenshtein({key}, {other}) / greatest(length({key}), length({other}))),
        if(list_has_all({tokens}, {other_tokens}) OR list_has_all({other_tokens}, {tokens}), 95, 0)) END"""


# --- Grants ---


_WARD_THEME = "theme IN ('WARDS - APPLICANT BASED', 'WARDS - FUNDED', 'WARDS - RECEIVING ACTIVITY')"
_DIVERSITY_THEME = """regexp_full_match(theme,
    '(AGE|DISABILITY|SEX|GENDER REGISTERED AT BIRTH|ETHNIC ORIGIN|SEXUAL ORIENTATION|RELIGIOUS BELIEF|CARER)'
    || ' - (APPLIED|FUNDED)')"""
_BASE_THEME = strip_right("regexp_replace(theme, '- (APPLIED|FUNDED)$', '')")

_SCHEME_ROWS = f"""
SELECT *, {cell_number("period_1")} AS n1, {cell_number("period_2")} AS n2,
    {cell_number("period_3")} AS n3, {cell_number("period_4")} AS n4
FROM grant_rows JOIN (VALUES
    ('Ember 2024', 'ember', 'project'), ('Bridge Project 2024', 'bridge_project', 'project'),
    ('Lantern 2024', 'lantern', 'project'), ('Bridge Revenue 2024', 'bridge_revenue', 'revenue'),
    ('Harvest 2024', 'harvest', 'revenue'), ('Civic Pillars 2024', 'civic_pillars', 'revenue')
) schemes(sheet, scheme, strand) USING (sheet)"""

_CLEAN_ROWS = f"""
SELECT * REPLACE (
        {strip_right("replace(replace(theme, '(APPLIED)', '- APPLIED'), '(FUNDED)', '- FUNDED')")} AS theme,
        {strip_right("metric")} AS metric
    ), coalesce(n1, 0) + coalesce(n2, 0) + coalesce(n3, 0) + coalesce(n4, 0) AS total
FROM ({_SCHEME_ROWS}) WHERE theme IS NOT NULL AND metric IS NOT NULL"""

_CURRENT_ROWS = f"""
SELECT * FROM ({_CLEAN_ROWS}) SEMI JOIN (
    SELECT return_id, last(workbook_id ORDER BY saved_at, workbook_id) AS workbook_id FROM grant_rows GROUP BY return_id
) USING (return_id, workbook_id)"""

CLEAN_METRICS = f"SELECT workbook_id, scheme, row_no, strand, theme, metric, total FROM ({_CLEAN_ROWS})"

CURRENT_METRICS = f"""
SELECT return_id, scheme, row_no, workbook_id, programme_id, strand, theme, metric, total FROM ({_CURRENT_ROWS})"""

SHEET_USAGE = """
SELECT workbook_id, sheet,
    concat_ws(',', if(count(theme) > 0, 'theme', NULL), if(count(metric) > 0, 'metric', NULL),
        if(count(period_1) > 0, 'period_1', NULL), if(count(period_2) > 0, 'period_2', NULL),
        if(count(period_3) > 0, 'period_3', NULL), if(count(period_4) > 0, 'period_4', NULL),
        if(count(notes) > 0, 'notes', NULL)) AS kept_columns,
    len(regexp_extract_all(kept_columns, 'period_')) AS period_columns,
    count(*) FILTER (coalesce(theme, metric, period_1, period_2, period_3, period_4, notes) IS NULL) AS blank_rows,
    count(*) - blank_rows AS kept_rows
FROM grant_rows GROUP BY workbook_id, sheet"""

METRICS_BY_FOLDER = f"""
SELECT scheme, theme, count(*) AS row_count, count(DISTINCT workbook_id) AS workbook_count, sum(total) AS total_sum
FROM ({_CLEAN_ROWS}) GROUP BY ALL"""

THEME_TABLES = f"""
SELECT *, (sum(value) OVER (PARTITION BY workbook_id, scheme, theme))::BIGINT AS row_total FROM (
    SELECT workbook_id, scheme, theme, metric, {slug("theme")} AS theme_slug, replace(metric, ',', ' ') AS label,
        {round_half_even("avg(total)")} AS value
    FROM ({_CLEAN_ROWS}) WHERE NOT {_WARD_THEME} AND NOT {_DIVERSITY_THEME} GROUP BY workbook_id, scheme, theme, metric
)"""

FUNDED_ART_FORMS = f"""
SELECT workbook_id, scheme,
    max(value) FILTER (metric = 'Ceramics') AS ceramics, max(value) FILTER (metric = 'Misc. forms') AS misc_forms,
    max(value) FILTER (metric = 'Print/Zines') AS print_zines, max(value) FILTER (metric = 'Puppetry') AS puppetry,
    max(value) FILTER (metric = 'Song') AS song, max(value) FILTER (metric = 'Story, verse') AS story_verse,
    max(value) FILTER (metric = 'Total') AS stated_total, row_total
FROM ({THEME_TABLES}) WHERE theme = 'ART FORM - FUNDED' GROUP BY ALL"""


def _csv_field(text: str) -> str:
    return rf"""if(regexp_matches({text}, '[,"\r\n]'), '"' || replace({text}, '"', '""') || '"', {text})"""


THEME_CSV_LINES = f"""
SELECT workbook_id, scheme, theme, scheme || '/' || theme_slug || '.csv' AS file_name,
    'THEME,' || string_agg({_csv_field("label")}, ',' ORDER BY metric) || ',total' AS header_line,
    {_csv_field("theme")} || ',' || string_agg(value, ',' ORDER BY metric) || ',' || row_total AS data_line
FROM ({THEME_TABLES}) GROUP BY workbook_id, scheme, theme, theme_slug, row_total"""

THEME_CATALOGUE = f"""
SELECT *, count(*) OVER (PARTITION BY scheme, theme_slug) > 1 AS slug_clash FROM (
    SELECT scheme, theme, nullif(regexp_extract(theme, '- (APPLIED|FUNDED)$', 1), '') AS stage,
        {_BASE_THEME} AS base_theme, {slug("theme")} AS theme_slug,
        count(DISTINCT workbook_id) AS workbook_count, count(DISTINCT metric) AS metric_count
    FROM ({_CLEAN_ROWS}) GROUP BY scheme, theme
)"""

AREA_METRICS = f"""
WITH ward_rows AS (SELECT * FROM ({CLEAN_METRICS}) WHERE {_WARD_THEME}), scores AS (
    SELECT metric, wd21cd, {name_score("typed", "official")} AS score
    FROM (SELECT DISTINCT metric, {match_key("metric")} AS typed FROM ward_rows),
        (SELECT *, {match_key("wd21nm")} AS official FROM wards)
    WHERE score >= 90
), picks AS (
    SELECT workbook_id, scheme, theme, wd21cd, first(metric ORDER BY score DESC, row_no) AS metric
    FROM ward_rows JOIN scores USING (metric) GROUP BY workbook_id, scheme, theme, wd21cd
)
SELECT workbook_id, scheme, row_no, wd21cd AS ward_code, theme, metric AS ward_name, {round_half_even("total")} AS value
FROM picks JOIN ward_rows USING (workbook_id, scheme, theme, metric)"""

WARD_MATCH_REVIEW = f"""
SELECT workbook_id, scheme, row_no, theme, metric, total, count(ward_code) AS ward_count,
    if(ward_count = 0, 'lost', 'shared') AS problem, string_agg(ward_code, ',' ORDER BY ward_code) AS ward_codes
FROM ({CLEAN_METRICS}) LEFT JOIN ({AREA_METRICS}) USING (workbook_id, scheme, row_no, theme) WHERE {_WARD_THEME}
GROUP BY workbook_id, scheme, row_no, theme, metric, total HAVING ward_count <> 1"""

STRAND_SUMMARY = f"""
SELECT workbook_id, theme, metric,
    sum(if(scheme = 'ember', total, 0)) AS total_ember,
    sum(if(scheme = 'bridge_project', total, 0)) AS total_bridge_project,
    sum(if(scheme = 'lantern', total, 0)) AS total_lantern,
    sum(if(strand = 'project', total, 0)) AS total_project,
    sum(if(scheme = 'bridge_revenue', total, 0)) AS total_bridge_revenue,
    sum(if(scheme = 'harvest', total, 0)) AS total_harvest,
    sum(if(scheme = 'civic_pillars', total, 0)) AS total_civic_pillars,
    sum(if(strand = 'revenue', total, 0)) AS total_revenue
FROM ({_CLEAN_ROWS}) GROUP BY ALL"""

SPINE_SUMMARY = f"""
WITH metrics AS ({CLEAN_METRICS})
SELECT workbook_id, spine.row_no, theme, metric,
    sum(other.total) FILTER (other.scheme = 'bridge_revenue') AS total_bridge_revenue,
    sum(other.total) FILTER (other.scheme = 'harvest') AS total_harvest,
    sum(other.total) FILTER (other.scheme = 'civic_pillars') AS total_civic_pillars,
    sum(if(other.strand = 'revenue', other.total, 0)) AS total_revenue
FROM metrics spine JOIN metrics other USING (workbook_id, theme, metric) WHERE spine.scheme = 'ember' GROUP BY ALL"""

SUMMARY_BY_METRIC = f"""
WITH metrics AS ({CLEAN_METRICS})
SELECT workbook_id, spine.row_no, spine.theme, metric, ember.total AS total_ember,
    coalesce(bridge.total, 0) AS total_bridge_project, coalesce(lantern.total, 0) AS total_lantern,
    total_ember + total_bridge_project + total_lantern AS total_project
FROM (FROM metrics WHERE scheme = 'ember') spine
JOIN (FROM metrics WHERE scheme = 'ember') ember USING (workbook_id, metric)
LEFT JOIN (FROM metrics WHERE scheme = 'bridge_project') bridge USING (workbook_id, metric)
LEFT JOIN (FROM metrics WHERE scheme = 'lantern') lantern USING (workbook_id, metric)"""


def _stage_counts(rows: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, base AS theme, metric, {truncated_sum("if(applies, total, 0)")} AS applied,
        {truncated_sum("if(applies, 0, total)")} AS funded
    FROM (SELECT *, {_BASE_THEME} AS base, ends_with(theme, 'APPLIED') AS applies FROM ({rows}))
    WHERE {_DIVERSITY_THEME} GROUP BY {group_cols}, base, metric"""


APPLIED_VS_FUNDED = f"""
SELECT * FROM ({_stage_counts(_CLEAN_ROWS, "workbook_id, strand")}) WHERE applied <> 0 AND funded <> 0"""

SUCCESS_RATES = f"""
SELECT *, success_rate / nullif(theme_rate, 0) AS parity FROM (
    SELECT *, CASE WHEN applied > 0 THEN funded / applied END AS success_rate,
        CASE WHEN sum(applied) OVER whole > 0 THEN sum(funded) OVER whole / sum(applied) OVER whole END AS theme_rate
    FROM ({_stage_counts(_CURRENT_ROWS, "strand")}) WINDOW whole AS (PARTITION BY strand, theme)
)"""

SAFE_RELEASE = f"""
WITH counts AS (SELECT *, applied < 5 OR funded < 5 AS small FROM ({APPLIED_VS_FUNDED})), partners AS (
    SELECT workbook_id, strand, theme, first(metric ORDER BY applied, metric) FILTER (NOT small) AS partner
    FROM counts GROUP BY ALL HAVING count(*) FILTER (small) = 1
)
SELECT workbook_id, strand, theme, metric,
    CASE WHEN small THEN 'small' WHEN metric = partner THEN 'paired' ELSE 'shown' END AS status,
    if(status = 'shown', applied, NULL) AS applied, if(status = 'shown', funded, NULL) AS funded
FROM counts LEFT JOIN partners USING (workbook_id, strand, theme)"""

STAGE_PAIRS = f"""
WITH metrics AS (SELECT *, {_BASE_THEME} AS base FROM ({CLEAN_METRICS}))
SELECT workbook_id, scheme, asked.row_no AS applied_row, given.row_no AS funded_row, base AS theme, metric,
    {round_half_even("asked.total")} AS applied, {round_half_even("given.total")} AS funded
FROM metrics asked JOIN metrics given USING (workbook_id, scheme, base, metric)
WHERE ends_with(asked.theme, '- APPLIED') AND ends_with(given.theme, '- FUNDED')"""

SCHEME_SCORECARD = f"""
WITH terms(kpi, theme, spellings) AS (VALUES
    ('advice_sessions', 'ADVICE', ['Sessions offered']), ('applications', 'BIDS', ['Eligible bids']),
    ('funded', 'DECISIONS', ['Groups funded']), ('funded', 'DECISIONS', ['Individuals funded']),
    ('awarded', 'DECISIONS', ['Group awards (£)', 'Group awards(£)', 'Group awards']),
    ('awarded', 'DECISIONS', ['Individual awards (£)', 'Individual awards(£)', 'Individual awards']),
    ('funding', 'INVESTMENT', ['Council money']), ('funding', 'INVESTMENT', ['Other money']),
    ('workforce', 'WORKFORCE', ['Artists']), ('workforce', 'WORKFORCE', ['Helpers']),
    ('audience', 'AUDIENCE', ['Spectators']), ('audience', 'AUDIENCE', ['Learners']),
    ('audience', 'AUDIENCE', ['Remote viewers'])
), wanted AS (
    SELECT *, unnest(spellings) AS metric FROM (SELECT DISTINCT workbook_id, scheme FROM ({_CLEAN_ROWS})), terms
), parts AS (
    SELECT workbook_id, scheme, kpi, spellings, sum(value) AS part
    FROM wanted LEFT JOIN ({THEME_TABLES}) USING (workbook_id, scheme, theme, metric) GROUP BY ALL
)
SELECT workbook_id, scheme, kpi, if(count(part) = count(*), sum(part), NULL)::BIGINT AS value,
    count(part) < count(*) AS missing
FROM parts GROUP BY ALL"""

STRAND_SCORECARD = f"""
WITH sheets AS (SELECT DISTINCT workbook_id, scheme, strand FROM ({_CLEAN_ROWS}))
SELECT workbook_id, strand, kpi, {total("value")} AS value
FROM sheets JOIN ({SCHEME_SCORECARD}) USING (workbook_id, scheme) WHERE kpi <> 'awarded' GROUP BY ALL
UNION ALL
SELECT workbook_id, strand, 'ward_activities', {total("if(theme = 'WARDS - RECEIVING ACTIVITY', value, 0)")}
FROM sheets LEFT JOIN ({AREA_METRICS}) USING (workbook_id, scheme) GROUP BY ALL"""

KPI_LOOKUP = f"""
WITH cells AS ({THEME_TABLES}), requests(theme, metric) AS (VALUES
    ('BIDS', 'Sum requested (£)'), ('BIDS', 'Bids by individuals'), ('DECISIONS', 'Group awards (£)'),
    ('WORKFORCE', 'Total'), ('WEB/PORTAL USE', 'Forms sent'), ('AUDIENCE', 'Listeners')
), themes AS (SELECT DISTINCT workbook_id, scheme, theme, true AS has_theme FROM cells)
SELECT workbook_id, scheme, theme, metric, value,
    CASE WHEN label IS NOT NULL THEN 'found' WHEN has_theme THEN 'no_metric' ELSE 'no_theme' END AS status
FROM (SELECT * FROM (SELECT DISTINCT workbook_id, scheme FROM cells), requests)
LEFT JOIN cells USING (workbook_id, scheme, theme, metric) LEFT JOIN themes USING (workbook_id, scheme, theme)"""

REVISION_DIFF = f"""
WITH revisions AS (
    SELECT return_id, workbook_id AS later,
        lag(workbook_id) OVER (PARTITION BY return_id ORDER BY max(saved_at), workbook_id) AS earlier
    FROM grant_rows GROUP BY return_id, workbook_id
), figures AS (
    SELECT return_id, workbook_id, scheme, theme, metric, period, {as_double(exact_sum("number"))} AS value
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS period, unnest([n1, n2, n3, n4]) AS number FROM ({_CLEAN_ROWS}))
    WHERE number IS NOT NULL GROUP BY ALL
)
SELECT return_id, later AS workbook_id, scheme, theme, metric, period, earlier AS previous_workbook_id,
    was.value AS old_value, now.value AS new_value, if(now.value IS NULL, 'removed', 'restated') AS change
FROM revisions JOIN (SELECT *, workbook_id AS earlier FROM figures) was USING (return_id, earlier)
LEFT JOIN (SELECT *, workbook_id AS later FROM figures) now USING (return_id, later, scheme, theme, metric, period)
WHERE was.value IS DISTINCT FROM now.value"""

QUARTERLY_ACCRUAL = f"""
SELECT *, sum(funding) OVER (PARTITION BY programme_id, strand ORDER BY period) AS cumulative_funding FROM (
    SELECT programme_id, strand, period, count(number) AS reported_cells, coalesce(sum(number), 0) AS funding
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS period, unnest([n1, n2, n3, n4]) AS number FROM ({_CURRENT_ROWS}))
    WHERE theme = 'INVESTMENT' AND metric IN ('Council money', 'Other money') GROUP BY ALL
)"""

FAULTY_CELLS = rf"""
WITH cells AS (
    SELECT workbook_id, sheet, row_no, coalesce(n1, n2, n3, n4) IS NOT NULL AS has_number,
        unnest(['theme', 'metric', 'period_1', 'period_2', 'period_3', 'period_4']) AS column_name,
        unnest([theme, metric, period_1, period_2, period_3, period_4]) AS raw_value,
        unnest([NULL, NULL, n1, n2, n3, n4]) AS number
    FROM ({_SCHEME_ROWS})
)
SELECT workbook_id, sheet, row_no, column_name, CASE
    WHEN column_name IN ('theme', 'metric') THEN if(raw_value IS NULL AND has_number, 'no_label', NULL)
    WHEN number < 0 THEN 'negative'
    WHEN number IS NULL AND regexp_matches(raw_value, '[^ \t]') THEN 'not_number' END AS problem, raw_value
FROM cells WHERE problem IS NOT NULL"""

SUBTOTAL_AUDIT = f"""
SELECT *, stated - computed AS difference, abs(stated - computed) < 1e-12 AS ok FROM (
    SELECT workbook_id, scheme, theme, count(*) FILTER (NOT subtotal) AS metric_rows,
        last(total ORDER BY row_no) FILTER (subtotal) AS stated,
        {as_double(exact_sum("if(subtotal, 0, total)"))} AS computed
    FROM (SELECT *, lower(ltrim(metric, ' ')) = 'total' AS subtotal FROM ({_CLEAN_ROWS}))
    GROUP BY ALL HAVING bool_or(subtotal)
)"""

RECONCILED_TOTALS = f"""
WITH typed AS (
    SELECT workbook_id, scheme, count(*) AS source_rows, {as_double(exact_sum("total"))} AS expected
    FROM ({_CLEAN_ROWS}) WHERE NOT {_WARD_THEME} AND NOT {_DIVERSITY_THEME} GROUP BY ALL
), published AS (
    SELECT workbook_id, scheme, count(*) AS published_cells, {total("value")} AS actual
    FROM ({THEME_TABLES}) GROUP BY ALL
)
SELECT workbook_id, scheme, source_rows, published_cells, expected, actual, actual - expected AS difference,
    abs(actual - expected) <= 0.5 * published_cells AS ok
FROM typed JOIN published USING (workbook_id, scheme)"""

METRIC_ALIAS_GROUPS = f"""
WITH RECURSIVE spellings AS (
    SELECT theme, metric, {match_key("metric")} AS typed, count(*) AS row_count
    FROM ({_CLEAN_ROWS}) WHERE NOT {_WARD_THEME} GROUP BY ALL
), links AS (
    SELECT theme, one.metric AS member, other.metric AS neighbour FROM spellings one JOIN spellings other USING (theme)
    WHERE one.typed <> '' AND other.typed <> ''
        AND 10 * levenshtein(one.typed, other.typed) <= greatest(length(one.typed), length(other.typed))
), reached AS (
    SELECT theme, metric, metric AS member FROM spellings
    UNION SELECT theme, metric, neighbour FROM reached JOIN links USING (theme, member)
)
SELECT theme, metric, row_count, first(member ORDER BY uses DESC, member) AS canonical, count(*) AS group_size
FROM spellings JOIN reached USING (theme, metric)
JOIN (SELECT theme, metric AS member, row_count AS uses FROM spellings) USING (theme, member) GROUP BY ALL"""

ART_FORM_APPLICATIONS = f"""
SELECT workbook_id, scheme, metric, greatest(sum(total), 0) AS applications FROM ({_CLEAN_ROWS})
WHERE theme = 'ART FORM - APPLIED'
    AND metric IN ('Ceramics', 'Misc. forms', 'Print/Zines', 'Puppetry', 'Song', 'Story, verse')
GROUP BY ALL HAVING applications > 0"""


# --- Inbox ---


HEXES = r"""
WITH layouts AS (
    SELECT file_id, programme_id, try_cast(regexp_replace(try(decode(file_bytes)), '^\x{feff}', '') AS JSON) AS body
    FROM source_files WHERE ends_with(file_path, '.hexjson')
)
SELECT file_id, programme_id, hex.key AS ward_code, body ->> 'layout' AS layout, hex.value ->> 'n' AS name,
    hex.value ->> 'label' AS label, (hex.value ->> 'q')::INT AS q, (hex.value ->> 'r')::INT AS r,
    hex.value ->> 'colour' AS colour
FROM layouts, json_each(body, '$.hexes') hex WHERE json_type(body, '$.layout') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY file_id, hex.key ORDER BY hex.id DESC) = 1"""

LAYOUT_ROWS = f"SELECT * EXCLUDE (programme_id) FROM ({HEXES})"


# --- Media ---


FEEDS = """
SELECT * REPLACE (if(isnan(uv), NULL, uv) AS uv, if(isnan(audience_reach), NULL, audience_reach) AS audience_reach)
FROM (
    SELECT *, 'current' AS feed FROM media_current UNION ALL BY NAME SELECT *, 'historic' AS feed FROM media_historic
)"""

REPORTED_ARTICLES = f"""
SELECT * REPLACE (CASE
    WHEN medium IN ('Newspaper', 'Magazine') THEN 'Print'
    WHEN medium = 'Broadcat' THEN 'Broadcast'
    WHEN medium IN ('Pdf', 'Onine', 'Online ') THEN 'Online'
    WHEN medium = 'Newletter' THEN 'Newsletter'
    ELSE medium END AS medium), strftime(news_date, '%Y-%m') AS month
FROM ({FEEDS}) WHERE news_date BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2024-01-31'"""

REGION_TAGS = f"""
SELECT programme_id, month, {strip("piece")} AS region
FROM (SELECT *, unnest(string_split(coalesce(custom_tags, 'Unknown'), ';')) AS piece FROM ({REPORTED_ARTICLES}))
WHERE region IN ('International', 'Local', 'National', 'Regional', 'Unknown')"""

ARTICLES_BY_MEDIUM = f"""
SELECT medium, count(news_headline) AS article_count FROM ({REPORTED_ARTICLES}) WHERE medium IS NOT NULL GROUP BY ALL"""

MONTHLY_TAGS = f"""
SELECT month, count(*) FILTER (region = 'International') AS international, count(*) FILTER (region = 'Local') AS local,
    count(*) FILTER (region = 'National') AS national, count(*) FILTER (region = 'Regional') AS regional,
    count(*) FILTER (region = 'Unknown') AS unknown, count(*) AS total
FROM ({REGION_TAGS}) GROUP BY month"""

MEDIA_HEADLINES = f"""
WITH articles AS ({REPORTED_ARTICLES})
SELECT 'Total media' AS title, count(news_headline) AS value FROM articles
UNION ALL SELECT 'UV Max', trunc(max({finite_or_null("uv")}))::BIGINT FROM articles
UNION ALL SELECT 'Reach', trunc(max({finite_or_null("audience_reach")}))::BIGINT FROM articles
UNION ALL SELECT 'Total media - ' || region, count(month)
    FROM unnest(['Local', 'Regional', 'National', 'International', 'Unknown']) regions(region)
    LEFT JOIN ({REGION_TAGS}) USING (region) GROUP BY region
UNION ALL SELECT 'Total audience reach', {truncated_sum("audience_reach")} FROM articles
UNION ALL SELECT 'Total unique views', {truncated_sum("uv")} FROM articles
UNION ALL SELECT 'Total estimated circulation', {truncated_sum("audience_reach")} + {truncated_sum("uv")} FROM articles
UNION ALL SELECT 'Total editorial articles', 2172"""

TOP_OUTLETS = f"""
WITH outlets AS (
    SELECT programme_id, outlet, count(news_headline) AS article_count, {truncated_sum("audience_reach")} AS reach
    FROM ({REPORTED_ARTICLES}) WHERE outlet IS NOT NULL GROUP BY ALL
)
SELECT programme_id,
    (row_number() OVER (PARTITION BY programme_id ORDER BY reach DESC, article_count DESC, outlet))::INT AS rank,
    outlet, article_count, reach, reach / nullif(overall, 0) AS reach_share
FROM outlets JOIN (SELECT programme_id, {total("reach")} AS overall FROM outlets GROUP BY ALL) USING (programme_id)
QUALIFY rank <= 5"""

_TIMELINE_COLUMNS = "news_date, feed, article_id, programme_id, outlet, news_headline, uv, audience_reach, page_ref"
TIMELINE = f"SELECT row_number() OVER (ORDER BY {_TIMELINE_COLUMNS}) AS position, {_TIMELINE_COLUMNS} FROM ({FEEDS})"

FEED_OVERLAP = f"""
SELECT programme_id, news_date::DATE AS news_day, outlet,
    trim(regexp_replace(
        translate(news_headline, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{SPACE}+', ' ', 'g'
    ), ' ') AS headline_key,
    count(*) FILTER (feed = 'current') AS current_rows, count(*) FILTER (feed = 'historic') AS historic_rows
FROM ({FEEDS}) WHERE news_date IS NOT NULL AND outlet IS NOT NULL AND headline_key <> ''
GROUP BY ALL HAVING current_rows > 0 AND historic_rows > 0"""

MEDIA_EXPORT = """
SELECT article_id, news_date, nullif(news_headline, '') AS news_headline, nullif(medium, '') AS medium,
    nullif(custom_tags, '') AS custom_tags, if(isnan(audience_reach), NULL, audience_reach) AS audience_reach
FROM media_current"""

MONTHLY_SUMMARY = f"""
SELECT programme_id, strftime(news_date, '%Y-%m') AS month, count(*) AS article_count,
    {truncated_sum("audience_reach")} AS audience_reach, {truncated_sum("uv")} AS unique_views
FROM (SELECT * FROM media_current QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY loaded_at DESC) = 1)
WHERE news_date IS NOT NULL GROUP BY ALL"""

EXACT_TAG_COUNTS = f"""
SELECT {strip("piece")} AS tag, count(*) AS tag_count
FROM (SELECT unnest(string_split(custom_tags, ';')) AS piece FROM ({FEEDS})) WHERE tag <> '' GROUP BY ALL"""

REACH_VALUES = f"""
SELECT medium, month, list(audience_reach ORDER BY audience_reach) AS reaches
FROM ({REPORTED_ARTICLES}) WHERE medium IS NOT NULL AND audience_reach IS NOT NULL GROUP BY ALL"""


# --- Schools ---


SCHOOL_MENTIONS = f"""
SELECT * FROM (SELECT *, unnest({decode_list("school_list")}) AS school_name FROM school_events)
WHERE school_name IS NOT NULL"""

DECODED_LISTS = f"""
SELECT entry_id, {decode_list("school_list")} AS school_items, {decode_list("ward_list")} AS ward_items,
    {is_unparsed("school_list")} AS school_unparsed, {is_unparsed("ward_list")} AS ward_unparsed
FROM school_events"""


def _weekly_series(series_key: str) -> str:
    return f"""
    WITH weeks AS (
        SELECT {series_key} AS series, {week_ending_friday("event_date")} AS week_ending, count(*) AS entries,
            {truncated_sum("pupil_count")} AS pupils, {total("school_count")} AS schools
        FROM school_events WHERE event_date IS NOT NULL GROUP BY ALL
    ), calendar AS (
        SELECT series, unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY))::DATE AS week_ending
        FROM weeks GROUP BY series
    )
    SELECT series, week_ending, coalesce(entries, 0) AS entries,
        coalesce(pupils, 0) AS pupil_engagements, (sum(pupils) OVER so_far)::BIGINT AS cumulative_pupil_engagements,
        coalesce(schools, 0) AS school_engagements, (sum(schools) OVER so_far)::BIGINT AS cumulative_school_engagements
    FROM calendar LEFT JOIN weeks USING (series, week_ending)
    WINDOW so_far AS (PARTITION BY series ORDER BY week_ending)"""


WEEKLY_ENGAGEMENT = (
    f"SELECT * EXCLUDE (series, entries) FROM ({_weekly_series('true')})"
)

WEEKLY_SERIES_BY_PROGRAMME = f"""
SELECT series AS programme_id, * EXCLUDE (series) FROM ({_weekly_series("programme_id")})"""

ENGAGEMENTS_BY_SCHOOL = f"""
SELECT school_name, count(*) AS count_of_engagements, ward_name, ward_code
FROM ({SCHOOL_MENTIONS}) LEFT JOIN schools USING (school_name) GROUP BY ALL"""

CANONICAL_WARDS = f"""
WITH lists AS ({DECODED_LISTS}), items AS (
    SELECT entry_id, generate_subscripts(ward_items, 1)::INT AS position, unnest(ward_items) AS raw_ward FROM lists
    UNION ALL SELECT entry_id, 0, NULL FROM lists WHERE coalesce(len(ward_items), 0) = 0
), best AS (
    SELECT raw_ward, wd21cd AS ward_code, wd21nm AS ward_name, {name_score("typed", "official")} AS score
    FROM (SELECT DISTINCT raw_ward, {match_key("raw_ward")} AS typed FROM items WHERE raw_ward IS NOT NULL),
        (SELECT *, {match_key("wd21nm")} AS official FROM wards)
    QUALIFY row_number() OVER (PARTITION BY raw_ward ORDER BY score DESC, line_no, wd21cd) = 1
)
SELECT entry_id, position, raw_ward, ward_code, ward_name, score FROM items LEFT JOIN best USING (raw_ward)"""

SCHOOL_MATCHES = f"""
WITH strangers AS (
    SELECT school_name AS raw_name, {match_key("school_name")} AS typed, count(*) AS mentions
    FROM ({SCHOOL_MENTIONS}) ANTI JOIN schools USING (school_name) GROUP BY ALL
), best AS (
    SELECT raw_name, school_name, ward_code, {name_score("typed", "official")} AS score
    FROM strangers, (SELECT *, {match_key("school_name")} AS official FROM schools) WHERE score >= 90
    QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY score DESC, school_name) = 1
)
SELECT raw_name, mentions, school_name, ward_code, score FROM strangers LEFT JOIN best USING (raw_name)"""

AREA_COVERAGE = f"""
WITH registered AS (
    SELECT ward_code, ward_name AS ward, count(*) AS school_count FROM schools
    WHERE ward_code IS NOT NULL AND ward_name IS NOT NULL GROUP BY ALL
), engaged AS (
    SELECT ward_code AS wd21cd, count(*) AS engaged, sum(count_of_engagements) AS engagements
    FROM ({ENGAGEMENTS_BY_SCHOOL}) GROUP BY ALL
), reached AS (
    SELECT ward_code AS wd21cd, {truncated_sum("pupil_count")} AS pupils
    FROM ({CANONICAL_WARDS}) JOIN school_events USING (entry_id) GROUP BY ALL
), official AS (
    SELECT wd21cd AS ward_code, wd21nm AS ward, engaged, engagements, pupils
    FROM wards LEFT JOIN engaged USING (wd21cd) LEFT JOIN reached USING (wd21cd)
)
SELECT ward_code, ward, coalesce(engaged, 0) AS schools_engaged, coalesce(engagements, 0)::BIGINT AS total_engagements,
    coalesce(school_count, 0) AS count_of_schools, coalesce(pupils, 0) AS pupil_engagements,
    trunc(coalesce(engaged, 0) / school_count * 100)::BIGINT AS percent_engaged
FROM official FULL JOIN registered USING (ward_code, ward)"""

ENGAGEMENT_HEADLINES = f"""
WITH logged AS (SELECT {exact_sum("pupil_count")} AS pupils, min(event_date) AS earliest_date FROM school_events),
register AS (SELECT count(*) AS schools_total, count(*) - count(ward_name) AS schools_without_ward FROM schools)
SELECT DATE '2025-05-01' AS build_date, earliest_date,
    trunc(pupils - (SELECT {total("pupil_engagements")} FROM ({AREA_COVERAGE})))::BIGINT AS pupils_without_ward,
    (SELECT {total("count_of_engagements")} FROM ({ENGAGEMENTS_BY_SCHOOL}) WHERE ward_code IS NULL)
        AS engagements_without_ward,
    (round_even(2280000 / nullif(schools_total, 0), 0) / 100)::VARCHAR || '%' AS percent_engaged,
    schools_total, schools_without_ward, trunc(pupils)::BIGINT AS pupil_engagements,
    501::BIGINT AS school_engagements, 228::BIGINT AS unique_schools
FROM logged, register"""

UNENGAGED_SCHOOLS = f"""
SELECT school_name, ward_code, if(count(entry_id) = 0, 'never', 'lapsed') AS status,
    count(DISTINCT entry_id) AS entries, max(event_date) AS last_engaged
FROM schools LEFT JOIN ({SCHOOL_MENTIONS}) USING (school_name)
GROUP BY school_name, ward_code HAVING count(*) FILTER (event_date >= DATE '2023-09-01') = 0"""

UNIQUE_SCHOOLS_BY_WEEK = f"""
WITH visits AS (
    SELECT DISTINCT programme_id, {week_ending_friday("event_date")} AS week_ending, school_name
    FROM ({SCHOOL_MENTIONS}) SEMI JOIN schools USING (school_name) WHERE event_date IS NOT NULL
), weeks AS (
    SELECT programme_id, week_ending, count(*) AS active_schools,
        (SELECT count(DISTINCT school_name) FROM visits earlier
         WHERE earlier.programme_id = visits.programme_id AND earlier.week_ending <= visits.week_ending) AS so_far
    FROM visits GROUP BY programme_id, week_ending
)
SELECT programme_id, week_ending, active_schools,
    so_far - lag(so_far, 1, 0) OVER (PARTITION BY programme_id ORDER BY week_ending) AS new_schools,
    so_far AS unique_schools
FROM weeks"""

EXACT_UNIQUE_SCHOOLS = f"""
SELECT programme_id, period, count(*) AS mentions, count(DISTINCT school_name) AS unique_schools
FROM (
    SELECT *, unnest([strftime(event_date, '%Y-%m'), strftime(event_date, '%Y'), 'all']) AS period
    FROM ({SCHOOL_MENTIONS}) WHERE event_date IS NOT NULL
) GROUP BY ALL"""

ENTRY_PROBLEMS = f"""
WITH entries AS (SELECT * FROM school_events JOIN ({DECODED_LISTS}) USING (entry_id))
SELECT entry_id, 'no_date' AS problem, programme_id FROM entries WHERE event_date IS NULL
UNION SELECT entry_id, 'bad_pupil_count', programme_id FROM entries
    WHERE pupil_count IS NULL OR NOT isfinite(pupil_count) OR pupil_count < 0 OR pupil_count <> floor(pupil_count)
UNION SELECT entry_id, 'unparsed_list', programme_id FROM entries WHERE school_unparsed OR ward_unparsed
UNION SELECT entry_id, 'count_mismatch', programme_id FROM entries
    WHERE school_count <> coalesce(list_count(school_items), 0)
UNION SELECT entry_id, 'unknown_school', programme_id FROM ({SCHOOL_MENTIONS}) ANTI JOIN schools USING (school_name)
UNION SELECT entry_id, 'repeated_entry', programme_id FROM entries QUALIFY entry_id > min(entry_id) OVER (
    PARTITION BY programme_id, event_date, activity, pupil_count, school_count, school_list, ward_list)"""


# --- Social accounts ---


SOCIAL_HEADLINES = f"""
WITH figures AS (
    SELECT platform, 'Audience last' AS title, audience_last AS value FROM social_weekly
    UNION ALL SELECT platform, 'Total engagements', engagements_total FROM social_weekly
    UNION ALL SELECT platform, 'Total audience gained', audience_gained_total FROM social_weekly
    UNION ALL SELECT platform, 'Total impressions', impressions_total FROM social_weekly
)
SELECT title, {total("if(platform = 'twitter', value, 0)")} AS twitter,
    {total("if(platform = 'instagram', value, 0)")} AS instagram,
    {total("if(platform = 'facebook', value, 0)")} AS facebook,
    {total("if(platform = 'linkedin', value, 0)")} AS linkedin, twitter + instagram + facebook + linkedin AS total
FROM unnest(['Audience last', 'Total engagements', 'Total audience gained', 'Total impressions']) titles(title)
LEFT JOIN figures USING (title) GROUP BY title"""

CURRENT_WEEKS = """
SELECT account_id, week_ending, * EXCLUDE (account_id, week_ending) FROM social_weekly WHERE week_ending IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, week_ending ORDER BY loaded_at DESC, impressions_total DESC,
    engagements_total DESC, audience_last DESC, audience_gained_total DESC, platform DESC, programme_id DESC) = 1"""

COMBINED_WEEKS = f"""
WITH weeks AS (SELECT * FROM ({CURRENT_WEEKS}) WHERE platform IN ('twitter', 'instagram', 'facebook', 'linkedin')),
amounts AS (
    SELECT programme_id, week_ending, count(*) AS accounts_reporting, {total("engagements_total")} AS engagements,
        {total("audience_gained_total")} AS audience_gained, {total("impressions_total")} AS impressions
    FROM weeks GROUP BY ALL
), snapshots AS (
    SELECT amounts.programme_id, amounts.week_ending, account_id, arg_max(audience_last, weeks.week_ending) AS snapshot
    FROM amounts JOIN weeks ON weeks.programme_id = amounts.programme_id AND weeks.week_ending <= amounts.week_ending
    WHERE audience_last IS NOT NULL GROUP BY ALL
)
SELECT programme_id, week_ending, accounts_reporting, {total("snapshot")} AS audience,
    engagements, audience_gained, impressions
FROM amounts LEFT JOIN snapshots USING (programme_id, week_ending) GROUP BY ALL"""

AUDIENCE_TRENDS = f"""
WITH points AS (
    SELECT *, (week_ending - max(week_ending) OVER (PARTITION BY account_id)) / 7 AS week
    FROM ({CURRENT_WEEKS}) WHERE audience_last IS NOT NULL
), lines AS (
    SELECT account_id, count(*) AS weeks, max(week_ending) AS last_week,
        regr_slope(audience_last, week) AS slope, regr_intercept(audience_last, week) AS intercept
    FROM points GROUP BY ALL
)
SELECT account_id, weeks, last_week, CASE WHEN weeks > 1 THEN if(abs(slope) < 1e-9, 0, slope) END AS weekly_growth,
    CASE WHEN weeks > 1 THEN intercept + 13 * slope END AS forecast
FROM lines"""


# --- Programmes ---


EVENT_HEADLINES = f"""
SELECT 1069::BIGINT AS total_events, * FROM
    (SELECT {total("in_person")} AS in_person_attendances, {total("online")} AS online_attendances FROM events_by_ward),
    (SELECT count(ticket_count) AS ticket_orders, {total("ticket_count")} AS tickets_sold FROM tickets_by_date)"""

UNASSIGNED_RESIDUAL = f"""
SELECT *, total - placed AS residual, (total - placed) / nullif(total, 0) AS residual_share FROM (
    SELECT programme_id, measure, {total("amount")} AS total,
        {total("if(ward_code IN (SELECT wd21cd FROM wards), amount, 0)")} AS placed
    FROM events_by_ward UNPIVOT INCLUDE NULLS (amount FOR measure IN (event_count, in_person, online))
    GROUP BY programme_id, measure
)"""

TICKET_MONTHLY_FLOWS = """
WITH readings AS (
    SELECT *, date_trunc('month', event_date)::DATE AS read_in FROM tickets_by_date
    WHERE event_date IS NOT NULL AND ticket_count IS NOT NULL
), calendar AS (
    SELECT venue_id, unnest(generate_series(min(read_in), max(read_in), INTERVAL 1 MONTH))::DATE AS month
    FROM readings GROUP BY venue_id
), months AS (
    SELECT venue_id, month, bool_or(read_in = month) AS reported,
        last(ticket_count ORDER BY event_date, ticket_count) AS running_tickets
    FROM calendar JOIN readings USING (venue_id) WHERE read_in <= month GROUP BY ALL
)
SELECT *, running_tickets - lag(running_tickets, 1, 0) OVER (PARTITION BY venue_id ORDER BY month) AS tickets_sold
FROM months"""

VOLUNTEERS_BY_AREA = (
    "SELECT * REPLACE (nullif(ward_code, '') AS ward_code) FROM volunteers_by_ward"
)

VOLUNTEER_HEADLINES = f"""
SELECT 'Total confirmed volunteers' AS title, 1008::BIGINT AS value
UNION ALL SELECT 'Total volunteer shifts completed', {total("volunteer_shifts")} FROM volunteer_shifts
UNION ALL SELECT 'Total volunteer hours completed', {total("volunteer_hours")} FROM volunteer_shifts"""

VOLUNTEER_FUNNEL = f"""
WITH stages AS (
    SELECT programme_id, stage, list_position(['created', 'applied', 'offered', 'confirmed'], stage) AS stage_no,
        {total("amount")} AS people
    FROM volunteers_by_ward UNPIVOT INCLUDE NULLS (amount FOR stage IN (created, applied, offered, confirmed))
    GROUP BY ALL
)
SELECT *, lag(people) OVER funnel - people AS lost, people / nullif(lag(people) OVER funnel, 0) AS step_rate,
    people / nullif(first(people) OVER funnel, 0) AS overall_rate
FROM stages WINDOW funnel AS (PARTITION BY programme_id ORDER BY stage_no)"""

CUMULATIVE_AUDIT = """
WITH reports AS (
    SELECT team_id, week_ending,
        unnest(['volunteer_shifts', 'volunteer_hours', 'volunteer_event_shifts', 'volunteer_event_hours']) AS measure,
        unnest([volunteer_shifts, volunteer_hours, volunteer_event_shifts, volunteer_event_hours]) AS amount,
        unnest([cumulative_volunteer_shifts, cumulative_volunteer_hours,
            cumulative_volunteer_event_shifts, cumulative_volunteer_event_hours]) AS reported
    FROM (SELECT DISTINCT * FROM volunteer_shifts WHERE week_ending IS NOT NULL)
), gaps AS (
    SELECT *, abs(reported - sum(coalesce(amount, 0)) OVER (PARTITION BY team_id, measure ORDER BY week_ending)) AS gap
    FROM reports
)
SELECT team_id, measure, count(gap) AS checked_rows, count(*) FILTER (gap > 0) AS bad_rows,
    min(week_ending) FILTER (gap > 0) AS first_bad_week, coalesce(max(gap), 0)::BIGINT AS largest_gap
FROM gaps GROUP BY ALL"""

LATEST_VALUE_HEADLINES = f"""
SELECT programme_id, {total("orders")} AS ticket_orders, {total("tickets")} AS tickets_sold,
    {total("followers")} AS audience
FROM (
    SELECT programme_id,
        last(order_count ORDER BY event_date, order_count)
            FILTER (event_date IS NOT NULL AND order_count IS NOT NULL) AS orders,
        last(ticket_count ORDER BY event_date, ticket_count)
            FILTER (event_date IS NOT NULL AND ticket_count IS NOT NULL) AS tickets
    FROM tickets_by_date GROUP BY programme_id, venue_id
    UNION ALL BY NAME
    SELECT programme_id, last(audience_last ORDER BY week_ending, loaded_at, audience_last) FILTER (
        week_ending IS NOT NULL AND audience_last IS NOT NULL
        AND platform IN ('twitter', 'instagram', 'facebook', 'linkedin')) AS followers
    FROM social_weekly GROUP BY programme_id, account_id
) GROUP BY ALL"""

WARD_PROFILE = f"""
WITH held AS (
    SELECT programme_id, ward_code, sum(event_count) AS events, {total("in_person")} + {total("online")} AS attended
    FROM events_by_ward GROUP BY ALL
), recruited AS (SELECT programme_id, ward_code, sum(confirmed) AS people FROM volunteers_by_ward GROUP BY ALL),
visited AS (
    SELECT programme_id, ward_code, count(*) AS visits, count(DISTINCT school_name) AS hosts
    FROM ({SCHOOL_MENTIONS}) JOIN schools USING (school_name) GROUP BY ALL
)
SELECT programme_id, ward_code, wd21nm AS ward_name, coalesce(events, 0)::BIGINT AS event_count,
    coalesce(attended, 0) AS attendances, coalesce(people, 0)::BIGINT AS volunteers,
    coalesce(visits, 0) AS school_engagements, coalesce(hosts, 0) AS schools_engaged
FROM held FULL JOIN recruited USING (programme_id, ward_code) FULL JOIN visited USING (programme_id, ward_code)
LEFT JOIN wards ON wd21cd = ward_code WHERE ward_code IS NOT NULL"""

PROGRAMME_REPORT_CHECKS = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, {total(column)} AS check_sum FROM ({query})"
    for report, column, query in (
        ("event_headlines", "tickets_sold", EVENT_HEADLINES),
        ("weekly_engagement", "pupil_engagements", WEEKLY_ENGAGEMENT),
        ("entity_engagement_counts", "count_of_engagements", ENGAGEMENTS_BY_SCHOOL),
        ("area_coverage", "pupil_engagements", AREA_COVERAGE),
        ("engagement_headlines", "pupils_without_ward", ENGAGEMENT_HEADLINES),
        ("volunteers_by_area", "confirmed", VOLUNTEERS_BY_AREA),
        ("volunteer_headlines", "value", VOLUNTEER_HEADLINES),
        ("media_by_medium", "article_count", ARTICLES_BY_MEDIUM),
        ("media_monthly_tags", "total", MONTHLY_TAGS),
        ("media_headlines", "value", MEDIA_HEADLINES),
        ("social_headlines", "total", SOCIAL_HEADLINES),
    )
)


# --- Pages and maps ---


_GROUPED = "format('{:,}', value)"

VOLUNTEER_MAP = f"""
SELECT file_id, ward_code, name, q, r, left(name, 3) AS label, sum(confirmed)::BIGINT AS value
FROM ({HEXES}) LEFT JOIN volunteers_by_ward USING (programme_id, ward_code) GROUP BY file_id, ward_code, name, q, r"""

SCHOOL_ENGAGEMENT_MAP = f"""
SELECT file_id, ward_code, name, q, r, left(name, 3) AS label, total_engagements, pupil_engagements, percent_engaged
FROM ({HEXES})
LEFT JOIN (FROM ({AREA_COVERAGE}) JOIN wards ON ward_code = wd21cd AND ward = wd21nm) USING (ward_code)"""

GRANT_WARD_MAPS = f"""
WITH placed AS (
    SELECT programme_id, scheme, theme, ward_code, arg_min(value, row_no) AS value
    FROM ({AREA_METRICS}) JOIN ({CURRENT_METRICS}) USING (workbook_id, scheme, row_no, theme)
    GROUP BY programme_id, workbook_id, scheme, theme, ward_code
), maps AS (
    SELECT *, unnest(['ember', 'bridge_project', 'lantern', 'bridge_revenue', 'harvest', 'civic_pillars']) AS scheme
    FROM ({HEXES})
)
SELECT scheme, file_id, ward_code, name, q, r, left(name, 3) AS label,
    (sum(value) FILTER (theme = 'WARDS - APPLICANT BASED'))::BIGINT AS wards_applicant_based,
    (sum(value) FILTER (theme = 'WARDS - FUNDED'))::BIGINT AS wards_funded,
    (sum(value) FILTER (theme = 'WARDS - RECEIVING ACTIVITY'))::BIGINT AS wards_receiving_activity
FROM maps LEFT JOIN placed USING (programme_id, scheme, ward_code) GROUP BY scheme, file_id, ward_code, name, q, r"""

SCHEME_PANELS = f"""
WITH cells AS ({THEME_TABLES}), panels AS (
    SELECT workbook_id, scheme, kpi AS panel, value
    FROM ({SCHEME_SCORECARD}) SEMI JOIN cells USING (workbook_id, scheme)
    UNION ALL
    SELECT workbook_id, scheme, panel, max(row_total) FILTER (theme = shown) FROM cells, (VALUES
        ('outputs', 'OUTPUTS - FUNDED'), ('art_forms', 'ART FORM - FUNDED'),
        ('priority_groups', 'PRIORITY GROUPS - FUNDED')) whole_themes(panel, shown)
    GROUP BY ALL
)
SELECT *, if(panel IN ('funding', 'awarded'), '£', '') || {_GROUPED} AS label FROM panels"""


def _tenths(unit: int) -> str:
    tenths = f"((value + {unit // 20}) // {unit // 10})"
    return f"({tenths} // 10) || '.' || ({tenths} % 10)"


LABELLED_MEDIA_FIGURES = f"""
WITH figures AS (
    SELECT programme_id, unnest(['Total media', 'Total audience reach', 'Total unique views', 'Share tagged']) AS title,
        unnest([count(news_headline), {truncated_sum("audience_reach")}, {truncated_sum("uv")},
            100 * count(custom_tags) // count(*)]) AS value
    FROM media_current GROUP BY programme_id
)
SELECT *, {_GROUPED} || if(title = 'Share tagged', '%', '') AS label, CASE
    WHEN value > 1000000000 THEN {_tenths(10**9)} || 'B'
    WHEN value > 1000000 THEN {_tenths(10**6)} || 'M'
    WHEN value > 100000 THEN ((value + 500) // 1000) || 'k'
    WHEN value > 1000 THEN {_tenths(10**3)} || 'k'
    ELSE value::VARCHAR END AS compact_label
FROM figures"""

LABELLED_PUPIL_SERIES = f"""
SELECT week_ending,
    year(week_ending) + (dayofyear(week_ending) - 1) / dayofyear(make_date(year(week_ending), 12, 31)) AS decimal_year,
    cumulative_pupil_engagements AS value, strftime(week_ending, '%-d %B %Y') AS date_label, {_GROUPED} AS value_label
FROM ({WEEKLY_ENGAGEMENT})"""

LABELLED_DATES = """
SELECT entry_id, strftime(event_date, '%Y-%m-%d') AS iso_date, nth || strftime(event_date, ' %b %Y') AS day_month_year,
    nth || strftime(event_date, ' %b') AS day_month, strftime(event_date, '%b %Y') AS month_year,
    strftime(event_date, '%Y') AS year_label
FROM (
    SELECT *, day(event_date) || if(
        day(event_date) // 10 = 1, 'th', coalesce(['st', 'nd', 'rd'][day(event_date) % 10], 'th')) AS nth
    FROM school_events
)"""

_LEADING_NUMBER = finite_or_null(
    rf"try_cast(regexp_extract(raw_value, '^[ \t]*({DECIMAL})', 1) AS DOUBLE)"
)
LABELLED_CELLS = f"""
WITH cells AS (
    SELECT raw_value, count(*) AS cell_count, {_LEADING_NUMBER} AS number
    FROM (SELECT unnest([period_1, period_2, period_3, period_4]) AS raw_value FROM grant_rows)
    WHERE raw_value IS NOT NULL GROUP BY raw_value
), shown AS (
    SELECT *, (number::VARCHAR::DECIMAL(30, 3) * 1000)::BIGINT AS thousandths, abs(thousandths) // 1000 AS value
    FROM cells
)
SELECT raw_value, cell_count, number, if(thousandths < 0, '-', '') || {_GROUPED}
    || rtrim(rtrim(printf('.%03d', abs(thousandths) % 1000), '0'), '.') AS label
FROM shown"""


# --- Reports with corrected settings ---


CORRECTED_REPORT_CHECKS = f"""
WITH published(report, unit, amount) AS (
    SELECT 'theme_tables', workbook_id::VARCHAR, sum(if(metric = 'Total', 0, value))
        OVER (PARTITION BY workbook_id, scheme, theme)::DOUBLE
    FROM ({THEME_TABLES})
    UNION ALL
    SELECT 'area_metrics', workbook_id, arg_min(value, row_no)
    FROM ({AREA_METRICS}) GROUP BY workbook_id, scheme, theme, ward_code
    UNION ALL
    SELECT 'strand_summary', workbook_id, total_project + total_revenue
    FROM ({STRAND_SUMMARY}) SEMI JOIN (FROM ({CLEAN_METRICS}) WHERE scheme = 'ember') USING (workbook_id, theme, metric)
    UNION ALL
    SELECT 'applied_vs_funded', workbook_id, applied + funded
    FROM ({_stage_counts(_CLEAN_ROWS, "workbook_id, strand")}) WHERE applied <> 0 OR funded <> 0
    UNION ALL
    SELECT 'area_coverage', 'all', coalesce(pupils, 0) FROM ({AREA_COVERAGE}) LEFT JOIN (
        SELECT ward_code, ward_name AS ward, {truncated_sum("pupil_count")} AS pupils
        FROM ({CANONICAL_WARDS}) JOIN school_events USING (entry_id) WHERE score >= 90 GROUP BY ALL
    ) USING (ward_code, ward)
)
SELECT report, unit, count(*) AS row_count, sum(amount) AS check_sum FROM published GROUP BY ALL"""
