-- The verdict on each request.
SELECT request_id, endpoint, reject_reason IS NULL AS accepted, reject_reason,
       if(reject_reason = 'bad_json', NULL, n_items) AS n_items
FROM request_verdicts
