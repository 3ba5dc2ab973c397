"""SQL statements of the jobs whose result plain SQL can state.

Each constant computes, over the stored tables registered as views under
their own names (timestamps in UTC), exactly what the job of the same name
returns. The test suite runs them in DuckDB and compares.
"""

TRACKPOINTS_IN_SPAN_SQL = """
SELECT context, ts, source_ref, lat, lng FROM positions
WHERE ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""

TRACKPOINTS_IN_BOX_SQL = """
SELECT context, ts, source_ref, lat, lng FROM positions
WHERE lat BETWEEN 59.0 AND 60.5 AND lng BETWEEN 20.0 AND 26.0
"""

DOWNSAMPLE_TRACK_SQL = """
SELECT context, to_timestamp((epoch_us(ts) // 1000000 // 30) * 30) AS ts,
       round_even(avg(lat), 4) AS lat, round_even(avg(lng), 4) AS lng
FROM positions GROUP BY context, epoch_us(ts) // 1000000 // 30
"""

MINUTE_MEDIAN_TRACK_SQL = """
SELECT context, to_timestamp((epoch_us(ts) // 1000000 // 60) * 60) AS ts, median(lat) AS lat, median(lng) AS lng
FROM positions GROUP BY context, epoch_us(ts) // 1000000 // 60
"""

POSITION_COUNTS_SQL = """
SELECT (epoch_us(ts) // 1000000 // 3600) * 3600 * 1000 AS t, count(*) AS n FROM positions GROUP BY 1
"""

INGEST_RATE_SQL = """
WITH t AS (SELECT ts FROM positions UNION ALL SELECT ts FROM readings),
     s AS (SELECT epoch_us(ts) // 1000000 AS sec, count(*) AS n FROM t GROUP BY 1)
SELECT (sec // 60) * 60 * 1000 AS t, avg(n) AS rate FROM s GROUP BY 1
"""

RESAMPLE_VALUES_SQL = """
SELECT context, to_timestamp((epoch_us(ts) // 1000000 // 60) * 60) AS ts, avg(value::DOUBLE) AS value
FROM readings
WHERE path = 'navigation.speedOverGround'
  AND epoch_us(ts) // 1000000 BETWEEN epoch(TIMESTAMPTZ '2024-06-01 00:00:00+00') AND epoch(TIMESTAMPTZ '2024-06-30 23:59:59+00')
GROUP BY context, epoch_us(ts) // 1000000 // 60
"""

FLEET_RESAMPLE_VALUES_SQL = """
SELECT context, path, to_timestamp((epoch_us(ts) // 1000000 // 3600) * 3600) AS ts,
       avg(value::DOUBLE) AS value, count(*) AS n_values
FROM readings GROUP BY context, path, epoch_us(ts) // 1000000 // 3600
"""

VESSELS_IN_AREA_SQL = """
SELECT context, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts FROM positions
WHERE lat BETWEEN 59.0 AND 60.5 AND lng BETWEEN 20.0 AND 26.0
  AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-09-01 00:00:00+00'
GROUP BY context
"""

UNREGISTERED_VESSELS_SQL = """
SELECT context, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts FROM positions
WHERE context NOT IN (SELECT vessel_id FROM vessels) GROUP BY context
"""

VESSEL_ACTIVITY_SQL = """
SELECT v.vessel_id, v.name, count(p.ts) AS n_points,
       count(DISTINCT epoch_us(p.ts) // 86400000000) AS active_days, min(p.ts) AS first_ts, max(p.ts) AS last_ts
FROM vessels v LEFT JOIN positions p ON p.context = v.vessel_id
GROUP BY v.vessel_id, v.name
"""

LIST_VESSELS_SQL = "SELECT vessel_id, name FROM vessels"

VALIDATE_VESSEL_IDS_SQL = """
SELECT edit_id, vessel_id,
  regexp_full_match(vessel_id, 'urn:mrn:signalk:uuid:[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89abAB][0-9a-f]{3}-[0-9a-f]{12}')
  OR regexp_full_match(vessel_id, 'urn:mrn:imo:mmsi:[2-7][0-9]{8}') AS valid
FROM vessel_edits
"""

OWNER_EMAIL_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT owner_email, vessel_id FROM (
    SELECT owner_email, vessel_id FROM vessels UNION ALL SELECT owner_email, vessel_id FROM vessel_edits)
  WHERE owner_email IS NOT NULL)
SELECT owner_email, count(*) AS n_vessels, list_sort(list(vessel_id)) AS vessel_ids
FROM pairs GROUP BY owner_email HAVING count(*) >= 2
"""

OWNER_VESSELS_SQL = """
SELECT e.owner_email, v.vessel_id, v.name
FROM (SELECT DISTINCT owner_email FROM vessel_edits WHERE owner_email IS NOT NULL) e
LEFT JOIN vessels v ON v.owner_email = e.owner_email
"""

PROVISION_VESSEL_ACCOUNTS_SQL = """
SELECT username, is_superuser FROM broker_accounts WHERE username NOT IN (SELECT vessel_id FROM vessels)
UNION ALL SELECT vessel_id, false FROM vessels
"""

_REQUIRED_GRANTS = """
required AS (
  SELECT vessel_id AS username, 'signalk/delta/' || vessel_id AS topic, 7 AS rw FROM vessels
  UNION ALL SELECT vessel_id, 'signalk/delta/' || vessel_id || '/stats', 5 FROM vessels)
"""

PROVISION_VESSEL_GRANTS_SQL = f"""
WITH {_REQUIRED_GRANTS}
SELECT g.username, g.topic, g.rw FROM topic_grants g
WHERE NOT EXISTS (SELECT 1 FROM required r WHERE r.username = g.username AND r.topic = g.topic)
UNION ALL SELECT username, topic, rw FROM required
"""

GRANT_DRIFT_SQL = f"""
WITH {_REQUIRED_GRANTS}
SELECT r.username, r.topic, g.rw AS current_rw, r.rw AS required_rw
FROM required r LEFT JOIN topic_grants g ON g.username = r.username AND g.topic = r.topic
WHERE g.rw IS NULL OR g.rw <> r.rw
"""

SPLIT_SEGMENTS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER w > 180000000 THEN 1 ELSE 0 END AS brk
  FROM positions WINDOW w AS (PARTITION BY context ORDER BY ts, source_ref, lat, lng))
SELECT context, ts, source_ref, lat, lng,
       (1 + sum(brk) OVER (PARTITION BY context ORDER BY ts, source_ref, lat, lng ROWS UNBOUNDED PRECEDING))::INT AS segment_id
FROM o
"""

VESSEL_SEGMENT_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT context, (epoch_us(ts) // 1000000 // 30) * 30 AS sec FROM positions),
     o AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY context ORDER BY sec) > 180 THEN 1 ELSE 0 END AS brk FROM b),
     s AS (SELECT *, (1 + sum(brk) OVER (PARTITION BY context ORDER BY sec ROWS UNBOUNDED PRECEDING))::INT AS segment_id FROM o)
SELECT context, segment_id, to_timestamp(min(sec)) AS start, to_timestamp(max(sec)) AS "end", count(*) AS n_points
FROM s GROUP BY context, segment_id
"""

SEGMENT_STATS_SQL = """
WITH o AS (
  SELECT *, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM positions WINDOW w AS (PARTITION BY context ORDER BY ts, source_ref, lat, lng)),
b AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(pts) > 180000000 THEN 1 ELSE 0 END AS brk FROM o),
s AS (SELECT *, (1 + sum(brk) OVER (PARTITION BY context ORDER BY ts, source_ref, lat, lng ROWS UNBOUNDED PRECEDING))::INT AS segment_id,
        CASE WHEN pts IS NULL OR brk = 1 THEN 0.0 ELSE
          2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin((radians(lat) - radians(plat)) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(plng)) / 2), 2)))) END AS leg
      FROM b)
SELECT context, segment_id, min(ts) AS start, max(ts) AS "end", count(*) AS n_points, sum(leg) AS length_m
FROM s GROUP BY context, segment_id
"""

GEOFENCE_MEMBERSHIP_SQL = """
SELECT p.context, p.ts, p.source_ref, p.lat, p.lng, f.fence_order,
  2 * 6371008.8 * asin(sqrt(least(1.0,
      pow(sin((radians(f.lat) - radians(p.lat)) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(f.lat)) * pow(sin((radians(f.lng) - radians(p.lng)) / 2), 2))))
    < coalesce(f.radius_m, 50) AS inside
FROM positions p JOIN (SELECT DISTINCT * FROM geofences) f ON f.context = p.context
"""

ZOOM_PYRAMID_SQL = """
WITH bands(min_zoom, w, d) AS (VALUES (20, 2, 6), (18, 5, 6), (16, 5, 5), (14, 10, 5), (11, 30, 4), (9, 240, 3), (7, 600, 3), (0, 1800, 3))
SELECT min_zoom, context, to_timestamp(((epoch_us(ts) // 1000000) // w) * w) AS ts,
       round_even(avg(lat), any_value(d)) AS lat, round_even(avg(lng), any_value(d)) AS lng
FROM positions, bands GROUP BY min_zoom, context, ((epoch_us(ts) // 1000000) // w) * w
"""

STORED_TRACK_QUERY_SQL = """
SELECT context, ts, source_ref, lat, lng FROM positions
WHERE lat BETWEEN 59.0 AND 60.5 AND lng BETWEEN 20.0 AND 26.0
  AND ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-09-01 00:00:00+00'
"""
