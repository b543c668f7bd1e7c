-- Moving the earlier rows forward by the days between the audits equals moving the audit back.
WITH moved AS (
  SELECT * REPLACE (inspection_date + ($as_of - DATE '2024-04-01')::INTEGER AS inspection_date)
  FROM ($history_at_previous_audit)
),
b AS (WITH inspection_history AS (SELECT * FROM moved) SELECT * FROM ($audit_status)),
a AS ($audit_status)
SELECT coalesce(a.list_name, b.list_name) AS list_name, coalesce(a.entry, b.entry) AS entry,
       coalesce(a.item_number, b.item_number) AS item_number,
       CASE WHEN b.entry IS NULL THEN 'entered' WHEN a.entry IS NULL THEN 'left'
            ELSE 'judge_changed' END AS change,
       b.judge AS judge_before, a.judge AS judge_after
FROM b FULL JOIN a ON a.list_name = b.list_name AND a.entry = b.entry
                  AND a.item_number IS NOT DISTINCT FROM b.item_number
WHERE a.entry IS NULL OR b.entry IS NULL OR a.judge <> b.judge
