-- IM01 on identity-provider accounts: new, or logged in within 90 days.
WITH snap AS (
    SELECT * FROM (SELECT DISTINCT * FROM okta_users)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
)
SELECT tenancy, 'IM01' AS metric_id, profile_login AS resource, upload_timestamp,
       CAST(CASE WHEN date_diff('day', CAST(created AS DATE), CAST(upload_timestamp AS DATE)) < 90 THEN 1
                 WHEN date_diff('day', CAST(last_login AS DATE), CAST(upload_timestamp AS DATE)) < 90 THEN 1
                 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN date_diff('day', CAST(created AS DATE), CAST(upload_timestamp AS DATE)) < 90
            THEN 'New account, created ' || strftime(created, '%Y-%m-%d')
            ELSE 'Last login ' || strftime(last_login, '%Y-%m-%d') END AS detail
FROM snap
WHERE status = 'ACTIVE'
