SELECT player_id, CASE WHEN payer = 1 THEN 'payer' WHEN payer = 0 THEN 'non-payer' END AS payer_label FROM players
