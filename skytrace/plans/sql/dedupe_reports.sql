-- Reports equal in every column but report_id collapsed to one row each.
SELECT min(report_id) AS report_id, count(*) AS copies
FROM position_reports
GROUP BY poll_time, icao24, callsign, origin_country, time_position, last_contact, longitude, latitude,
         baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi,
         position_source
