-- Four pass/fail test rows per recorded probe.
WITH p AS (SELECT DISTINCT * FROM domain_probes)
SELECT tenancy, upload_timestamp, domain, 'port_80' AS test, COALESCE(http_status = 200, false) AS result FROM p
UNION ALL
SELECT tenancy, upload_timestamp, domain, 'port_443', COALESCE(https_status = 200, false) FROM p
UNION ALL
SELECT tenancy, upload_timestamp, domain, 'redirect_80_to_443',
       COALESCE(first_hop_status = 301 AND starts_with(first_hop_location, 'https://'), false) FROM p
UNION ALL
SELECT tenancy, upload_timestamp, domain, 'ssl_certificate_valid',
       COALESCE(verified_https_status = 200, false) FROM p
