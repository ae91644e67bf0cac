-- Per owning team and patch: hosts and open findings of the latest uploads that the patch would mend.
WITH findings AS (
    SELECT DISTINCT tenancy, id, aid, COALESCE(cve.exploit_status, 0) >= 90 AS has_exploit,
           COALESCE(cve.cisa_info.is_cisa_kev, false) AS is_cisa_kev,
           CAST(try_cast(NULLIF(cve.published_date, '') AS TIMESTAMPTZ) AS TIMESTAMP) AS published_on,
           UNNEST(remediation.entities).action AS action
    FROM cs_findings f
    WHERE status IN ('open', 'reopen') AND cve.id <> ''
      AND upload_timestamp = (SELECT max(upload_timestamp) FROM cs_findings m WHERE m.tenancy = f.tenancy)
), patches AS (
    SELECT DISTINCT * EXCLUDE (action),
           CASE WHEN starts_with(action, 'Update Apple Mac OS') THEN 'Update Apple Mac OS'
                WHEN contains(action, 'to version') THEN split_part(action, 'to version', 1)
                WHEN contains(action, 'to a version') THEN split_part(action, 'to a version', 1)
                ELSE action END AS patch
    FROM findings WHERE action <> ''
), systems AS (
    SELECT upper(resource) AS resource, any_value(business_unit) AS business_unit, any_value(team) AS team
    FROM asset_register WHERE lower(resource_type) = 'system' GROUP BY 1 HAVING count(*) = 1
), hosts AS (
    SELECT DISTINCT tenancy, device_id, upper(serial_number) AS resource FROM cs_hosts h
    WHERE upload_timestamp = (SELECT max(upload_timestamp) FROM cs_hosts m WHERE m.tenancy = h.tenancy)
)
SELECT p.tenancy, COALESCE(s.business_unit, 'undefined') AS business_unit, COALESCE(s.team, 'undefined') AS team,
       patch, count(DISTINCT aid) AS hosts, count(DISTINCT id) AS findings,
       count(DISTINCT id) FILTER (has_exploit) AS exploitable,
       count(DISTINCT id) FILTER (is_cisa_kev) AS known_exploited, min(published_on) AS oldest_published
FROM patches p
LEFT JOIN hosts h ON h.tenancy = p.tenancy AND h.device_id = p.aid
LEFT JOIN systems s ON s.resource = h.resource
GROUP BY ALL
