-- Status text to status group, exactly as stored.
SELECT CAST(status AS VARCHAR) AS status, CAST(status_group AS VARCHAR) AS status_group
FROM status_groups
