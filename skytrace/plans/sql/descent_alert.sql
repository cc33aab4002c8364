-- Airspace tag, descent metrics and the rapid-descent alert of each report.
WITH t AS (
  SELECT report_id, baro_altitude, vertical_rate,
         (latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS in_vietnam,
         vertical_rate < 0 AS is_descending,
         CASE WHEN vertical_rate < 0 THEN -vertical_rate ELSE 0.0 END AS descent_rate
  FROM position_reports
)
SELECT report_id, in_vietnam, is_descending, descent_rate,
       (is_descending AND descent_rate > 5.0 AND baro_altitude > 500.0 AND in_vietnam) AS descent_alert
FROM t
