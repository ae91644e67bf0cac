-- OP02: recently updated devices used by a known account are under management.
WITH dev AS (
    SELECT * FROM (SELECT DISTINCT * FROM okta_devices)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
du_all AS (
    SELECT d.tenancy, d.upload_timestamp, d.id AS device_id, u.management_status, u."user".id AS user_id
    FROM (SELECT DISTINCT * FROM okta_devices) d, UNNEST(d.embedded_users) AS t(u)
),
du AS (
    SELECT * FROM du_all
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
),
acc AS (
    SELECT * FROM (SELECT DISTINCT * FROM okta_users)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
)
SELECT du.tenancy, 'OP02' AS metric_id,
       COALESCE(acc.profile_email, acc.profile_login, du.user_id) AS resource,
       du.upload_timestamp,
       CAST(CASE WHEN du.management_status = 'MANAGED' THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN du.management_status = 'MANAGED'
            THEN concat_ws(' ', dev.profile.platform, dev.profile.manufacturer, dev.profile.model)
            ELSE COALESCE(du.management_status, 'unknown') || ': '
                 || concat_ws(' ', dev.profile.platform, dev.profile.manufacturer, dev.profile.model)
       END AS detail
FROM du
JOIN dev ON dev.id = du.device_id AND dev.tenancy = du.tenancy
        AND CAST(dev.upload_timestamp AS DATE) = CAST(du.upload_timestamp AS DATE)
JOIN acc ON acc.id = du.user_id AND acc.tenancy = du.tenancy
        AND CAST(acc.upload_timestamp AS DATE) = CAST(du.upload_timestamp AS DATE)
WHERE acc.profile_login IS NOT NULL
  AND date_diff('day', CAST(dev.lastupdated AS DATE), CAST(du.upload_timestamp AS DATE)) <= 30
