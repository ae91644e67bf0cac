-- Endpoint-sensor hosts with the reduced-functionality flag.
SELECT tenancy, upload_timestamp, device_id, cid AS client_id, hostname, serial_number,
       platform_name, os_version, first_seen, last_seen,
       lower(COALESCE(reduced_functionality_mode, '')) NOT IN ('no', 'false', 'none', '')
           AS reduced_functionality_mode,
       status AS host_status, local_ip
FROM (SELECT DISTINCT * FROM cs_hosts)
