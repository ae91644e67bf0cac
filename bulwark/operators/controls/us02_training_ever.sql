-- US02: active accounts passed awareness training at least once.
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
    SELECT CAST(upload_timestamp AS DATE) AS day, user_email AS email, max(completion_date) AS last_pass
    FROM enr WHERE status = 'Passed' GROUP BY 1, 2
)
SELECT acc.tenancy, 'US02' AS metric_id, acc.profile_login AS resource, acc.upload_timestamp,
       CAST(CASE WHEN p.last_pass IS NOT NULL THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN p.last_pass IS NOT NULL THEN 'Training passed ' || strftime(p.last_pass, '%Y-%m-%d')
            ELSE 'Training never passed' END AS detail
FROM acc LEFT JOIN passes p
  ON p.day = CAST(acc.upload_timestamp AS DATE) AND p.email = acc.profile_login
WHERE acc.status = 'ACTIVE' AND acc.profile_login IS NOT NULL
