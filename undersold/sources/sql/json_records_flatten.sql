-- uses: json_records_extract
WITH RECURSIVE nodes AS (
    SELECT payload_id, position, '' AS field, []::UBIGINT[] AS route, record::JSON AS node
    FROM json_records_extract
    UNION ALL
    SELECT
        payload_id,
        position,
        CASE
            WHEN json_type(node) = 'ARRAY' THEN field
            WHEN field = '' THEN child.key
            ELSE field || '_' || child.key
        END,
        list_append(route, child.id),
        coalesce(child.value, 'null'::JSON)
    FROM nodes, json_each(node) child
    WHERE json_type(node) = 'OBJECT' OR json_array_length(node) = 1
)
SELECT
    payload_id,
    position,
    field,
    CASE json_type(node)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'list'
        ELSE 'number'
    END AS kind,
    CASE WHEN kind IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE WHEN kind = 'number' THEN node::DOUBLE END AS number_value,
    CASE WHEN kind = 'list' THEN json_array_length(node)::INT END AS list_size,
    CASE WHEN kind = 'list' THEN node::VARCHAR END AS list_json
FROM nodes
WHERE json_type(node) <> 'OBJECT' AND json_array_length(node) <> 1
QUALIFY row_number() OVER (PARTITION BY payload_id, position, field ORDER BY route DESC) = 1
