inspection_date DESC NULLS LAST, branch, CASE WHEN branch < 2 THEN id END DESC NULLS LAST, seq
