CASE WHEN disposition_type = 'Return to Supplier' THEN 'Return to Supplier'
     WHEN disposition_type IN ('Accept As Is', 'Forward to QA') THEN 'Accept As Is'
     ELSE 'unknown' END
