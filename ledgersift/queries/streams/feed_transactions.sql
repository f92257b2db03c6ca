-- Each transaction of the feed once, shaped and cleaned like the log.
WITH tx_log AS (SELECT DISTINCT ON (tx_rowid) *, NULL::INTEGER AS isfraud FROM tx_feed)
SELECT * FROM $logged_transactions
