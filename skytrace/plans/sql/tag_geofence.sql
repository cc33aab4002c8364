-- Each report tagged with whether it lies in the monitored box (three-valued).
SELECT report_id, latitude, longitude,
       (latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS in_vietnam
FROM position_reports
