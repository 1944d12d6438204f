SELECT *, sum(in_cents - out_cents) OVER (PARTITION BY account_no ORDER BY month)::BIGINT AS running_net_cents
FROM (
    SELECT account_no, date_trunc('month', posted_on)::DATE AS month, count(*) AS txns,
        sum(greatest(cents, 0))::BIGINT AS in_cents, sum(greatest(-cents, 0))::BIGINT AS out_cents
    FROM deposit_txn WHERE account_no IS NOT NULL AND posted_on IS NOT NULL AND cents IS NOT NULL GROUP BY ALL
)
