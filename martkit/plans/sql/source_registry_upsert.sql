-- Source registrations upserted by (target, label), target ids resolved.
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
  FROM ctrl_source GROUP BY target_data, source_label)
SELECT t.target_id, s.source_id, s.source_label, s.v.source_data AS source_data,
       s.v.source_enabled AS source_enabled, s.v.field_map AS field_map,
       s.v.transformation AS transformation
FROM sreg s JOIN treg t ON s.target_data = t.target_data
