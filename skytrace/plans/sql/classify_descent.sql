-- Category of each report: emergency, landing, rapid_descent or normal (first match wins).
WITH t AS (
  SELECT report_id, squawk, on_ground, baro_altitude,
         vertical_rate < 0 AS is_descending,
         CASE WHEN vertical_rate < 0 THEN -vertical_rate ELSE 0.0 END AS descent_rate,
         (vertical_rate < 0 AND (CASE WHEN vertical_rate < 0 THEN -vertical_rate ELSE 0.0 END) > 5.0
          AND baro_altitude > 500.0
          AND latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS descent_alert
  FROM position_reports
)
SELECT report_id,
       CASE WHEN squawk IN ('7500', '7600', '7700') THEN 'emergency'
            WHEN descent_alert IS TRUE AND descent_rate > 10.0 THEN 'emergency'
            WHEN is_descending IS TRUE AND on_ground IS FALSE AND baro_altitude <= 500.0 THEN 'landing'
            WHEN descent_alert IS TRUE THEN 'rapid_descent'
            ELSE 'normal' END AS category
FROM t
