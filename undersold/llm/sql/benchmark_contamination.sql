-- The words of each document inside 13-word windows of benchmark items. A shorter item is one window.
WITH texts AS (
  SELECT
    row_number() OVER (ORDER BY is_item, id, text) AS row_no,
    is_item,
    id,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
  FROM (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
  )
), placed AS (
  SELECT row_no, is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
  FROM texts
), windows AS (
  SELECT
    *,
    string_agg(word || ' ', '') OVER (
      PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
  FROM placed
), hit_words AS (
  SELECT own.row_no, item.id::VARCHAR AS item_id, own.place + unnest(range(least(item.n, 13))) AS place
  FROM windows AS own
  JOIN windows AS item ON own.word = item.word AND starts_with(own.passage, item.passage)
  WHERE NOT own.is_item AND item.is_item AND item.place <= greatest(item.n - 13, 0)
), hits AS (
  SELECT
    row_no,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
  FROM hit_words
  GROUP BY row_no
)
SELECT
  id AS doc_id,
  len(words) AS n_words,
  coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items,
  sha256(coalesce(item_ids, '')) AS items_sha256,
  coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
