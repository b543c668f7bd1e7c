SELECT upper(trim(h.item_number, $whitespace)) AS item_number, count(*) AS rejects,
       sum(count(*)) OVER ()::BIGINT AS total_rejects
FROM inspection_history h WHERE results = 'R' AND h.item_number IS NOT NULL
GROUP BY 1 QUALIFY rejects * 500 >= total_rejects
