-- Each document without the words in 50-word windows that a document with a smaller id also has.
WITH texts AS (
  SELECT
    row_number() OVER (ORDER BY doc_id, text) AS row_no,
    doc_id,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
  FROM texts
), windows AS (
  SELECT
    *,
    CASE WHEN place + 50 <= n THEN md5(string_agg(word, ' ') OVER (
      PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) END AS passage
  FROM placed
), judged AS (
  SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_copy
  FROM windows
), covered AS (
  SELECT *, bool_or(is_copy) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS goes
  FROM judged
), kept AS (
  SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
  FROM covered
  WHERE goes IS NOT TRUE
  GROUP BY row_no
)
SELECT
  doc_id,
  len(words) AS n_words,
  len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
