-- Training enrollments with blank ids and emails as NULL.
SELECT tenancy, upload_timestamp, enrollment_id, content_type, module_name, campaign_name,
       NULLIF(user_id, 0) AS user_id,
       CASE WHEN regexp_matches(user_email, '^[ \t\n\r\f\v]*$') THEN NULL ELSE user_email END
           AS user_email,
       enrollment_date, start_date, completion_date, status, time_spent,
       COALESCE(policy_acknowledged, false) AS policy_acknowledged
FROM (SELECT DISTINCT * FROM training_enrollments)
