-- Callsigns with edge white space removed; blank gives NULL.
SELECT report_id, callsign,
       NULLIF(regexp_replace(callsign, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS callsign_clean
FROM position_reports
