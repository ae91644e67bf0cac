-- OP01 on endpoint-sensor hosts: reported within 30 days.
WITH snap AS (
    SELECT * FROM (SELECT DISTINCT * FROM cs_hosts)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
)
SELECT tenancy, 'OP01' AS metric_id, serial_number AS resource, upload_timestamp,
       CAST(CASE WHEN date_diff('day', CAST(last_seen AS DATE), CAST(upload_timestamp AS DATE)) < 31
                 THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN date_diff('day', CAST(last_seen AS DATE), CAST(upload_timestamp AS DATE)) < 31
            THEN 'Last seen ' || strftime(last_seen, '%Y-%m-%d')
            ELSE 'Not seen since ' || strftime(last_seen, '%Y-%m-%d') END AS detail
FROM snap
WHERE serial_number IS NOT NULL
