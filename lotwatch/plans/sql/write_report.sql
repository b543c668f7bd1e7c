SELECT list_name, judge, count(*) AS row_count FROM ($audit_status) GROUP BY list_name, judge
