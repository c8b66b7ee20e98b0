-- Rows whose amount is not a usable number, with the reason.
SELECT file_path, dt, event_id, category, amount,
       CASE WHEN trim(amount) = 'NaN' THEN 'nan' ELSE 'unparseable' END AS reason
FROM event_rows WHERE CASE WHEN amount IS NULL THEN NULL WHEN regexp_full_match(trim(amount), '-?[0-9]+(\.[0-9]+)?') THEN 'number' WHEN trim(amount) = 'NaN' THEN 'nan' ELSE 'unparseable' END IN ('nan', 'unparseable')
