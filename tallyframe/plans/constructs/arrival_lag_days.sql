SELECT transaction_id, (received_at::DATE - purchased_at::DATE)::INTEGER AS lag_days FROM purchases
