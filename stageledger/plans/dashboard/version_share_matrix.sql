WITH used AS (
    SELECT * FROM weekly_version_share WHERE share IS NOT NULL
), grid AS (
    SELECT * FROM (SELECT DISTINCT week_end FROM used), (SELECT DISTINCT os_name, app_version FROM used)
)
SELECT week_end, os_name, app_version, coalesce(share, 0) AS share
FROM grid LEFT JOIN used USING (week_end, os_name, app_version)
