-- Kaplan-Meier curves of the adverts' ages, per source.
WITH lifetimes AS (
    SELECT coalesce(nullif(source, ''), 'unknown') AS source, bool_or(verdict = 'expired') AS has_ended,
        coalesce(min(probed_at) FILTER (verdict = 'expired'), max(probed_at)) AS observed_until, scraped_at
    FROM stored_jobs JOIN classify_by_content USING (url)
    WHERE verdict <> 'error' AND probed_at >= scraped_at
    GROUP BY url, source, scraped_at
), ages AS (
    SELECT source, date_sub('day', scraped_at, observed_until)::INT AS age_days,
        sum(count(*)) OVER (PARTITION BY source ORDER BY age_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
    FROM lifetimes
    GROUP BY source, age_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY source ORDER BY age_days) AS survival
FROM ages
