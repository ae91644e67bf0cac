-- Per simulated phishing test: deliveries opened, clicked, entered data, reported.
WITH latest AS (
    SELECT DISTINCT * FROM phish_recipients
    QUALIFY upload_timestamp = max(upload_timestamp) OVER (PARTITION BY recipient_id)
),
g AS (
    SELECT pst_id,
           count(*) FILTER (WHERE delivered_at IS NOT NULL) AS delivered,
           count(*) FILTER (WHERE delivered_at IS NOT NULL AND opened_at IS NOT NULL) AS opened,
           count(*) FILTER (WHERE delivered_at IS NOT NULL AND clicked_at IS NOT NULL) AS clicked,
           count(*) FILTER (WHERE delivered_at IS NOT NULL AND data_entered_at IS NOT NULL) AS data_entered,
           count(*) FILTER (WHERE delivered_at IS NOT NULL AND reported_at IS NOT NULL) AS reported
    FROM latest GROUP BY pst_id
)
SELECT pst_id, delivered, opened, clicked, data_entered, reported,
       CAST(clicked AS DOUBLE) / NULLIF(delivered, 0) AS click_rate
FROM g
