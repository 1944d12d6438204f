SELECT data_source, account_no, count(*) AS txns, min(posted_on) AS first_posted, max(posted_on) AS last_posted
FROM deposit_txn ANTI JOIN (SELECT * FROM account_link WHERE customer_no IS NOT NULL) USING (account_no)
WHERE account_no IS NOT NULL GROUP BY ALL
