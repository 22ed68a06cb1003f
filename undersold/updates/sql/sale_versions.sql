-- uses: valid_changes
WITH events AS (
    SELECT DISTINCT *, false AS is_deleted FROM price_paid
    UNION ALL BY NAME
    SELECT * FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY transaction_id, release_date)
)
SELECT
    * EXCLUDE (release_date, is_deleted),
    release_date AS valid_from,
    lead(release_date) OVER in_time AS valid_to,
    (count(*) FILTER (NOT is_deleted) OVER in_time)::INT AS version_no
FROM events
WINDOW in_time AS (PARTITION BY transaction_id ORDER BY release_date NULLS FIRST)
QUALIFY NOT is_deleted
