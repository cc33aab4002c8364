-- Position reports inside the monitored box, and inside the country's outline by counting the edges east of them.
WITH corners AS (
  SELECT unnest([102.1, 105.3, 108.0, 105.9, 108.9, 109.4, 106.8, 104.8, 104.4, 107.5, 107.3, 105.1, 103.9]) AS x,
         unnest([22.4, 23.3, 21.6, 19.0, 15.3, 12.0, 10.3, 8.6, 10.4, 12.3, 15.0, 18.6, 20.4]) AS y, unnest(range(13)) AS i
), edges AS (
  SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM corners a JOIN corners b ON b.i = (a.i + 1) % 13
), crossings AS (
  SELECT report_id, count(*) AS n FROM position_reports JOIN edges
    ON (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1)
  GROUP BY report_id
)
SELECT report_id, latitude, longitude,
       latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5 AS in_vietnam,
       CASE WHEN NOT isnan(latitude) AND NOT isnan(longitude) THEN coalesce(n, 0) % 2 = 1 END AS in_airspace
FROM position_reports LEFT JOIN crossings USING (report_id)
