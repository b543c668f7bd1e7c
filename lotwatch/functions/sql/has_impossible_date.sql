coalesce(manufacturing_month NOT BETWEEN 1 AND 12
         OR manufacturing_year NOT BETWEEN 1000 AND 9999, false)
