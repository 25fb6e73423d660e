SELECT seq, db, tbl, op, payload
FROM logged_changes JOIN listed_databases USING (db)
WHERE tbl = 'purchase' OR starts_with(tbl, 'wallet') OR starts_with(tbl, 'stock')
