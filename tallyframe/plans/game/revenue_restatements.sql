WITH rows_once AS (
    SELECT purchased_at::DATE AS day, received_at::DATE AS known_on, amount FROM (SELECT DISTINCT * FROM purchases)
),
dates AS (SELECT DISTINCT day, known_on FROM rows_once)
SELECT d.day, d.known_on,
       count(*) FILTER (r.known_on = d.known_on) AS purchases_added,
       coalesce(sum(r.amount) FILTER (r.known_on = d.known_on), 0) AS net_added,
       count(*) FILTER (r.known_on <= d.known_on) AS purchases_known,
       coalesce(sum(r.amount) FILTER (r.known_on <= d.known_on), 0) AS net_known,
       count(*) FILTER (r.known_on <= d.known_on) / count(*) AS known_share
FROM dates d JOIN rows_once r ON r.day = d.day
GROUP BY d.day, d.known_on
