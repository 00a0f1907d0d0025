-- One row per registered field.
WITH treg AS (
  SELECT target_data, MIN(target_id) AS target_id,
         max_by(struct_pack(target_type := target_type, history_data := history_data,
                            process_priority := process_priority, scd_type := scd_type,
                            data_field := data_field, meta_field := meta_field), target_id) AS v
  FROM ctrl_target GROUP BY target_data),
sreg AS (
  SELECT target_data, source_label, MIN(source_id) AS source_id,
         max_by(struct_pack(source_data := source_data, source_enabled := source_enabled,
                            field_map := field_map, transformation := transformation), source_id) AS v
  FROM ctrl_source GROUP BY target_data, source_label),
fields AS (
  SELECT t.target_data, 'data' AS field_kind, t.v.data_field AS js FROM treg t
  UNION ALL
  SELECT t.target_data, 'meta', t.v.meta_field FROM treg t),
items AS (
  SELECT target_data, field_kind, CAST(g.i AS INTEGER) AS field_no, json_extract(js, '$[' || (g.i - 1) || ']') AS f
  FROM fields, LATERAL (SELECT unnest(range(1, CAST(json_array_length(js) AS INTEGER) + 1)) AS i) g
  WHERE js IS NOT NULL)
SELECT target_data, field_kind, field_no,
       json_extract_string(f, '$.FIELD_NAME') AS field_name,
       COALESCE(json_extract_string(f, '$.FIELD_TRANS'), '') AS field_trans,
       json_extract_string(f, '$.FIELD_TYPE') AS field_type,
       COALESCE(CAST(json_extract(f, '$.FIELD_FOR_KEY') AS BOOLEAN), false) AS for_key,
       COALESCE(CAST(json_extract(f, '$.FIELD_FOR_HASH') AS BOOLEAN), false) AS for_hash,
       upper(COALESCE(json_extract_string(f, '$.FIELD_TRANS'), '')) NOT IN ('IDENTITY', 'AUTOINCREMENT') AS loadable
FROM items
