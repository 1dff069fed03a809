-- Lead scores in twenty bins of width 5; 100 falls in the last bin.
SELECT CAST(b.bin AS INTEGER) AS bin, CAST(b.bin * 5 AS INTEGER) AS bin_start, CAST(b.bin * 5 + 5 AS INTEGER) AS bin_end,
       CAST(COALESCE(c.customers, 0) AS BIGINT) AS customers
FROM range(20) AS b(bin)
LEFT JOIN (
    SELECT LEAST(CAST(floor(lead_score / 5) AS BIGINT), 19) AS bin, count(*) AS customers
    FROM lead_scores WHERE lead_score IS NOT NULL GROUP BY 1
) AS c ON c.bin = b.bin
