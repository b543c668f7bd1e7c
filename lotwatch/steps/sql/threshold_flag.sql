SELECT *, coalesce(age_days > 180, false) AS stale FROM ($age_days)
