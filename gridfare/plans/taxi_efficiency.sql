-- Per taxi: pings, exact idle and busy reports, busy share of the two.
SELECT details.id AS taxi_id, count(*) AS n_pings,
       count(*) FILTER (WHERE details.state = 'idle') AS n_idle,
       count(*) FILTER (WHERE details.state = 'busy') AS n_busy,
       CASE WHEN count(*) FILTER (WHERE details.state IN ('idle', 'busy')) > 0
            THEN count(*) FILTER (WHERE details.state = 'busy')
                 / count(*) FILTER (WHERE details.state IN ('idle', 'busy')) END AS busy_share
FROM taxi_pings WHERE details.id IS NOT NULL GROUP BY 1
