-- Registry rows breaking the declared rules.
SELECT 'ctrl_target' AS table_name, target_id AS row_id, 'target_not_null' AS rule FROM ctrl_target WHERE target_data IS NULL
UNION ALL
SELECT 'ctrl_target', target_id, 'target_pk' FROM ctrl_target
WHERE target_id IN (SELECT target_id FROM ctrl_target GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'ctrl_source', source_id, 'source_not_null' FROM ctrl_source WHERE source_data IS NULL OR target_data IS NULL
UNION ALL
SELECT 'ctrl_source', source_id, 'source_pk' FROM ctrl_source
WHERE source_id IN (SELECT source_id FROM ctrl_source GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL
SELECT 'ctrl_source', source_id, 'source_fk' FROM ctrl_source s
WHERE s.target_data IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ctrl_target t WHERE t.target_data = s.target_data)
