CASE WHEN regexp_full_match(item_number, '\p{Nd}{1,4}') THEN lpad(item_number, 5, '0')
     ELSE item_number END
