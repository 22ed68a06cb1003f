WITH documents AS (
    SELECT payload_id, TRY_CAST(payload AS JSON) AS document FROM hpi_payloads
), candidates AS (
    SELECT payload_id, NULL AS list_key, 0 AS place, document AS items FROM documents
    UNION ALL
    SELECT payload_id, member.key, member.id, member.value
    FROM documents, json_each(document) member
    WHERE json_type(document) = 'OBJECT'
), lists AS (
    SELECT payload_id, list_key, json_extract(items, '$[*]') AS items
    FROM candidates
    WHERE json_type(items) = 'ARRAY' AND json_type(items, '$[0]') = 'OBJECT'
    QUALIFY place = min(place) OVER (PARTITION BY payload_id)
), items AS (
    SELECT payload_id, list_key, generate_subscripts(items, 1) - 1 AS place, unnest(items) AS item
    FROM lists
)
SELECT
    payload_id,
    place::INT AS position,
    list_key,
    len(list_distinct(json_keys(item)))::INT AS field_count,
    item::VARCHAR AS record
FROM items
WHERE json_type(item) = 'OBJECT'
