WITH bought AS (
    SELECT DISTINCT player_id, item_code FROM purchases
    WHERE amount > 0 AND item_code IN (SELECT item_code FROM game_items)
),
single AS (SELECT item_code, count(*) AS buyers FROM bought GROUP BY item_code),
pairs AS (
    SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS buyers_both
    FROM bought a JOIN bought b ON a.player_id = b.player_id AND a.item_code < b.item_code
    GROUP BY ALL
),
everyone AS (SELECT count(DISTINCT player_id) AS n FROM bought)
SELECT item_a, item_b, a.buyers AS buyers_a, b.buyers AS buyers_b, buyers_both,
       buyers_both / n AS support, buyers_both::DOUBLE * n / (a.buyers::DOUBLE * b.buyers) AS lift
FROM pairs JOIN single a ON a.item_code = item_a JOIN single b ON b.item_code = item_b, everyone
