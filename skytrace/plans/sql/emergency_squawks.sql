-- Aircraft that squawked an emergency code, per code.
SELECT icao24, squawk,
       CASE squawk WHEN '7500' THEN 'unlawful_interference' WHEN '7600' THEN 'radio_failure'
                   WHEN '7700' THEN 'general_emergency' END AS meaning,
       timezone('UTC', min(poll_time)) AS first_seen, timezone('UTC', max(poll_time)) AS last_seen,
       count(*) AS reports
FROM position_reports
WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700')
GROUP BY icao24, squawk
