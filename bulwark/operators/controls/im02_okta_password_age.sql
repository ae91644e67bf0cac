-- IM02 on identity-provider accounts: new, or password changed within a year.
WITH snap AS (
    SELECT * FROM (SELECT DISTINCT * FROM okta_users)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
)
SELECT tenancy, 'IM02' AS metric_id, profile_login AS resource, upload_timestamp,
       CAST(CASE WHEN date_diff('day', CAST(created AS DATE), CAST(upload_timestamp AS DATE)) < 365 THEN 1
                 WHEN date_diff('day', CAST(password_changed AS DATE), CAST(upload_timestamp AS DATE)) < 365 THEN 1
                 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN date_diff('day', CAST(created AS DATE), CAST(upload_timestamp AS DATE)) < 365
            THEN 'New account, created ' || strftime(created, '%Y-%m-%d')
            ELSE 'Password changed ' || strftime(password_changed, '%Y-%m-%d') END AS detail
FROM snap
WHERE status = 'ACTIVE' AND profile_login IS NOT NULL
