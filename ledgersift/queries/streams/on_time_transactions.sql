SELECT * FROM $feed_transactions WHERE arrival_step - step BETWEEN 0 AND 24
