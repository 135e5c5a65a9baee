SELECT feed, CAST(count(*) AS BIGINT) AS documents FROM feed_payloads GROUP BY feed
