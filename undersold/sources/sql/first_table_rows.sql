-- The cell texts of each row of a page's first table. SQL has no entity decoder, so this knows
-- only the entities that the area pages use.
WITH tables AS (
    SELECT page_id, regexp_extract(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<table\b.*?(</table>|$)'
    ) AS markup
    FROM postcode_pages
), split AS (
    SELECT page_id, regexp_split_to_array(markup, '(?i)<tr\b[^>]*>')[2:] AS parts FROM tables
), table_rows AS (
    SELECT page_id, generate_subscripts(parts, 1) - 1 AS row_no, unnest(parts) AS markup FROM split
)
SELECT page_id, row_no::INT AS row_no, list_transform(
    regexp_split_to_array(markup, '(?i)<t[hd]\b[^>]*>')[2:],
    lambda cell: nullif(
        regexp_replace(cell, '<[^>]*>', '', 'g')
            .regexp_replace('&eacute;|&#233;', 'é', 'g')
            .regexp_replace('(\s|\xa0|&nbsp;)+', ' ', 'g')
            .replace('&amp;', '&')
            .trim(),
        ''
    )
) AS cells
FROM table_rows
