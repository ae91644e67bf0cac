-- One row per remediation entry of an open finding.
SELECT tenancy, upload_timestamp, id, COALESCE(e.action, '') AS action,
       COALESCE(e.id, '') AS entity_id, COALESCE(e.link, '') AS link,
       COALESCE(e.reference, '') AS reference, COALESCE(e.title, '') AS title,
       COALESCE(e.vendor_url, '') AS vendor_url
FROM (SELECT DISTINCT * FROM cs_findings) f, UNNEST(f.remediation.entities) AS t(e)
WHERE status IN ('open', 'reopen') AND cve.id IS NOT NULL AND cve.id <> ''
