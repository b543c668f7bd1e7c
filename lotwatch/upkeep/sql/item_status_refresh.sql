SELECT item_key, b.judge AS judge_before, a.judge AS judge_after,
       CASE WHEN b.judge IS NULL THEN 'inserted' WHEN a.judge IS NULL THEN 'deleted'
            WHEN a.judge <> b.judge THEN 'updated' ELSE 'unchanged' END AS action
FROM (WITH inspection_history AS ($history_at_previous_audit) SELECT * FROM ($item_status)) b
FULL JOIN ($item_status) a USING (item_key)
