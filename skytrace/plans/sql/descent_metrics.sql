-- Descending flag and descent rate of each report.
SELECT report_id, vertical_rate,
       vertical_rate < 0 AS is_descending,
       CASE WHEN vertical_rate < 0 THEN -vertical_rate ELSE 0.0 END AS descent_rate
FROM position_reports
