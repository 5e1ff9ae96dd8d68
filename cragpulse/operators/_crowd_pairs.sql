WITH p AS (SELECT * FROM {gym_runs} g WHERE scraper = 'crowd_json'),
c AS (SELECT * FROM {latest_responses} l WHERE method = 'POST')
SELECT p.site, p.run_id, p.url, c.status_code AS c_status, c.body AS c_body
FROM p LEFT JOIN c ON c.run_id = p.run_id AND c.url = p.url || '/crowd-indicator'
