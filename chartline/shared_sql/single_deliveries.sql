-- Each delivery once.
SELECT DISTINCT ON (delivery_id) * FROM dated_rows
