-- Devices with their profile flattened.
SELECT tenancy, upload_timestamp, id, status, created, lastupdated,
       profile.display_name AS profile_display_name, profile.platform AS profile_platform,
       profile.manufacturer AS profile_manufacturer, profile.model AS profile_model,
       profile.serial_number AS profile_serial_number, profile.os_version AS profile_os_version,
       profile.registered AS profile_registered
FROM (SELECT DISTINCT * FROM okta_devices)
