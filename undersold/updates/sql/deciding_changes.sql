-- uses: valid_changes
FROM valid_changes
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY release_date DESC, change_id DESC
) = 1
