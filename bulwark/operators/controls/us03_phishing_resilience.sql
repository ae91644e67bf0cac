-- US03: share of the last 30 days' simulated phishing emails each recipient did not click.
WITH snap AS (
    SELECT * FROM (SELECT DISTINCT * FROM phish_recipients)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
g AS (
    SELECT tenancy, user_email, upload_timestamp, count(*) AS delivered,
           count(clicked_at) AS clicked, max(clicked_at) AS last_click
    FROM snap
    WHERE user_email IS NOT NULL AND delivered_at IS NOT NULL
      AND date_diff('day', CAST(delivered_at AS DATE), CAST(upload_timestamp AS DATE)) <= 30
    GROUP BY ALL
)
SELECT tenancy, 'US03' AS metric_id, user_email AS resource, upload_timestamp,
       1.0 - CAST(clicked AS DOUBLE) / CAST(delivered AS DOUBLE) AS compliance,
       'Clicked ' || CAST(clicked AS VARCHAR) || ' of ' || CAST(delivered AS VARCHAR)
       || ' simulated phishing emails'
       || COALESCE(', last click ' || strftime(last_click, '%Y-%m-%d %H:%M:%S'), '') AS detail
FROM g
