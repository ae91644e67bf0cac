-- Each tenant's newest identity-account upload, as the final per-tenant snapshot.
SELECT * FROM okta_users
QUALIFY upload_timestamp = max(upload_timestamp) OVER (PARTITION BY tenancy)
