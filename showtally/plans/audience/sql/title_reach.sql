-- uses: demographic_shares
SELECT title, total_uv, band,
    round(percent_rank() OVER (ORDER BY total_uv) * 100)::INT AS reach,
    CASE WHEN total_uv >= 10000 THEN
        round(percent_rank() OVER (PARTITION BY total_uv >= 10000 ORDER BY total_uv) * 100)::INT
    END AS published_reach
FROM demographic_shares
ASOF JOIN (VALUES (0, '소형'), (100000, '중형'), (400000, '대형'), (1000000, '초대형'))
    AS bands(edge, band) ON total_uv >= edge
