WITH counted AS (
  SELECT division, coalesce(nullif(lower(trim(reject_code, $whitespace)), ''), 'uncoded') AS defect,
         count(*) AS rejects
  FROM ($inspections) WHERE results = 'R' GROUP BY 1, 2
)
SELECT *, row_number() OVER ranking AS position,
       rejects / sum(rejects) OVER (PARTITION BY division) AS share,
       sum(rejects) OVER ranking / sum(rejects) OVER (PARTITION BY division) AS cumulative_share
FROM counted WINDOW ranking AS (PARTITION BY division ORDER BY rejects DESC, defect)
