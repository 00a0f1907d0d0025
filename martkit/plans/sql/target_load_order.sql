-- Planned load order of the registered targets.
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
enabled AS (
  SELECT t.target_id, CAST(COUNT(*) AS INTEGER) AS n FROM sreg s JOIN treg t ON s.target_data = t.target_data
  WHERE s.v.source_enabled GROUP BY 1),
listed AS (
  SELECT t.target_id, t.target_data, t.v.target_type AS target_type,
         TRY_CAST(t.v.process_priority AS INTEGER) AS priority, t.v.scd_type AS scd_type,
         COALESCE(t.v.scd_type BETWEEN 1 AND 6
                  AND (t.v.scd_type NOT IN (4, 5) OR t.v.history_data IS NOT NULL), false) AS runnable,
         COALESCE(e.n, 0) AS sources
  FROM treg t LEFT JOIN enabled e ON e.target_id = t.target_id
  WHERE t.v.target_type IN ('DIM', 'FACT'))
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN target_type = 'DIM' THEN 0 ELSE 1 END,
                                        priority NULLS LAST, target_id) AS INTEGER) AS load_position,
       target_id, target_data, target_type, priority, scd_type, runnable, sources
FROM listed
