"""DuckDB reference queries for the expected contents of each stream's table once all input has been processed."""

from tallyhall.plans.sql import (
    CANONICAL_WARDS,
    REGION_TAGS,
    SCHOOL_MENTIONS,
    week_ending_friday,
    total,
    truncated_sum,
)

WEEKLY_TOTALS = f"""
SELECT programme_id, {week_ending_friday("event_date")} AS week_ending, count(*) AS entries,
    count(*) FILTER (logged_at::DATE - event_date > 14) AS late_entries,
    {truncated_sum("pupil_count")} AS pupil_engagements, {total("school_count")} AS school_engagements
FROM school_events WHERE event_date IS NOT NULL GROUP BY ALL"""

WARD_TOTALS = f"""
SELECT if(score >= 90, ward_code, 'UNKNOWN') AS ward_code, strftime(event_date, '%Y-%m') AS month,
    count(*) AS mentions, {truncated_sum("pupil_count")} AS pupil_engagements
FROM ({CANONICAL_WARDS}) JOIN school_events USING (entry_id)
WHERE raw_ward IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2"""

SCHOOL_SPELLS = f"""
WITH days AS (
    SELECT school_name, event_date, count(*) AS visits,
        event_date - lag(event_date) OVER (PARTITION BY school_name ORDER BY event_date) AS pause
    FROM ({SCHOOL_MENTIONS}) WHERE event_date IS NOT NULL GROUP BY school_name, event_date
)
SELECT school_name, min(event_date) AS first_date, max(event_date) AS last_date, sum(visits)::BIGINT AS engagements
FROM (SELECT *, sum(if(pause > 28, 1, 0)) OVER (PARTITION BY school_name ORDER BY event_date) AS spell FROM days)
GROUP BY school_name, spell"""

REGION_TAG_COUNTS = f"SELECT programme_id, month, region, count(*) AS tag_count FROM ({REGION_TAGS}) GROUP BY ALL"

DISTINCT_ARTICLES = """
SELECT DISTINCT article_id, loaded_at, programme_id, news_date, news_headline, outlet, medium, custom_tags
FROM media_current"""

EVENT_COVERAGE = """
SELECT days.*, count(DISTINCT article_id) AS article_count, min(news_date) AS first_news
FROM (
    SELECT programme_id, event_date, count(*) AS entries FROM school_events WHERE event_date IS NOT NULL GROUP BY ALL
) days
LEFT JOIN media_current news
    ON news.programme_id = days.programme_id AND news_date::DATE BETWEEN event_date AND event_date + 6
GROUP BY ALL"""

LATEST_AUDIENCE = """
SELECT account_id, platform, week_ending, audience_last AS audience,
    min(week_ending) OVER account AS first_week, max(audience_last) OVER account AS peak_audience
FROM social_weekly WHERE week_ending IS NOT NULL AND audience_last IS NOT NULL
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (account ORDER BY week_ending DESC, loaded_at DESC, audience_last DESC, platform DESC) = 1"""
