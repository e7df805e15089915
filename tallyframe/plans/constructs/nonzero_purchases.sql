SELECT * FROM purchases WHERE amount <> 0
