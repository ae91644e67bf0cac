-- US01: active accounts passed awareness training within the last year.
WITH acc AS (
    SELECT * FROM (SELECT DISTINCT * FROM okta_users)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
enr AS (
    SELECT * FROM (SELECT DISTINCT * FROM training_enrollments)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
passes AS (
    SELECT CAST(upload_timestamp AS DATE) AS day,
           CASE WHEN trim(user_email, ' \t\n\r\f' || chr(11)) = '' THEN NULL ELSE user_email END AS email,
           max(completion_date) AS last_pass
    FROM enr WHERE status = 'Passed' GROUP BY 1, 2
),
j AS (
    SELECT acc.tenancy, acc.profile_login, acc.upload_timestamp, p.last_pass,
           date_diff('day', CAST(p.last_pass AS DATE), CAST(acc.upload_timestamp AS DATE)) AS age
    FROM acc LEFT JOIN passes p
      ON p.day = CAST(acc.upload_timestamp AS DATE) AND p.email = acc.profile_login
    WHERE acc.status = 'ACTIVE' AND acc.profile_login IS NOT NULL
)
SELECT tenancy, 'US01' AS metric_id, profile_login AS resource, upload_timestamp,
       CAST(CASE WHEN age < 365 THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN last_pass IS NULL THEN 'Training never passed'
            WHEN age < 365 THEN 'Training recent, passed ' || strftime(last_pass, '%Y-%m-%d')
            ELSE 'Training stale, last passed ' || strftime(last_pass, '%Y-%m-%d') END AS detail
FROM j
