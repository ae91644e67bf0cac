-- NS02: domains serving HTTPS present a valid certificate.
WITH probes AS (
    SELECT * FROM (SELECT DISTINCT * FROM domain_probes)
    QUALIFY upload_timestamp = max(upload_timestamp)
        OVER (PARTITION BY tenancy, CAST(upload_timestamp AS DATE))
)
SELECT tenancy, 'NS02' AS metric_id, domain AS resource, upload_timestamp,
       CAST(CASE WHEN verified_https_status = 200 THEN 1 ELSE 0 END AS DOUBLE) AS compliance,
       CASE WHEN verified_https_status = 200 THEN 'Certificate valid'
            ELSE 'Certificate invalid' END AS detail
FROM probes
WHERE domain IS NOT NULL AND https_status = 200
