-- Every requested listener id, with whether a document has exactly that key.
WITH counts AS (SELECT listener_id, count(*) AS n_requests FROM story_requests GROUP BY listener_id)
SELECT c.listener_id, c.n_requests, d.listener_id IS NOT NULL AS found, d.display_name, d.email
FROM counts c LEFT JOIN listener_docs d ON c.listener_id = d.listener_id
