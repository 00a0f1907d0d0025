-- Target registrations upserted by table name, first id kept.
SELECT MIN(target_id) AS target_id,
       arg_max(target_label, target_id) AS target_label, arg_max(target_type, target_id) AS target_type,
       target_data,
       arg_max(history_data, target_id) AS history_data,
       arg_max(process_priority, target_id) AS process_priority,
       arg_max(scd_type, target_id) AS scd_type, arg_max(ctrl_field, target_id) AS ctrl_field,
       arg_max(data_field, target_id) AS data_field, arg_max(meta_field, target_id) AS meta_field
FROM (SELECT * FROM ctrl_target) GROUP BY target_data
