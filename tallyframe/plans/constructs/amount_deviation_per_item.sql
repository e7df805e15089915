SELECT item_code, STDDEV_SAMP(amount)::DOUBLE AS stddev FROM purchases GROUP BY item_code
