-- One row per device and embedded user.
SELECT d.tenancy, d.upload_timestamp, d.id AS device_id, u.created,
       u.management_status AS managementstatus, u.screen_lock_type AS screenlocktype,
       u."user".id AS user_id, u."user".status AS user_status,
       u."user".profile.login AS user_profile_login, u."user".profile.email AS user_profile_email
FROM (SELECT DISTINCT * FROM okta_devices) d, UNNEST(d.embedded_users) AS t(u)
