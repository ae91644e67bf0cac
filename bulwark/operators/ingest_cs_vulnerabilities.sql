-- Open findings with a vulnerability id, with exploit and patch flags.
SELECT tenancy, upload_timestamp, id, aid AS agent_id, cid AS client_id, status,
       cve.id AS cve_id, cve.description, cve.exprt_rating, cve.remediation_level, cve.severity,
       CAST(try_cast(NULLIF(created_timestamp, '') AS TIMESTAMPTZ) AS TIMESTAMP) AS created_at,
       CAST(try_cast(NULLIF(updated_timestamp, '') AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at,
       CAST(try_cast(NULLIF(cve.published_date, '') AS TIMESTAMPTZ) AS TIMESTAMP) AS published_on,
       CAST(try_cast(NULLIF(cve.spotlight_published_date, '') AS TIMESTAMPTZ) AS TIMESTAMP)
           AS spotlight_published_at,
       COALESCE(cve.cisa_info.is_cisa_kev, false) AS is_cisa_kev,
       COALESCE(suppression_info.is_suppressed, false) AS is_suppressed,
       COALESCE(cve.exploit_status, 0) AS exploit_status,
       COALESCE(cve.exploit_status, 0) >= 90 AS has_exploit,
       COALESCE(cve.remediation_level = 'O', false) AS has_patch,
       COALESCE(cve.exploitability_score, 0) AS exploitability_score,
       COALESCE(cve.impact_score, 0) AS impact_score,
       COALESCE(cve.base_score, 0) AS base_score
FROM (SELECT DISTINCT * FROM cs_findings)
WHERE status IN ('open', 'reopen') AND cve.id IS NOT NULL AND cve.id <> ''
