"""SQL statements (DuckDB) stating what the map jobs return.

The containment test here pairs every fix with every zone edge, which is fine for a
statement run over test tables; the Spark job uses a grid-cell equi-join instead.
"""

from __future__ import annotations

from quayside.operators.geo import PALETTE
from quayside.plans.message_sql import CLASSIFIED_CTE, PUSHED_POSITIONS_CTE
from quayside.plans.vessel_sql import (
    AIS_CTE,
    LAST_POSITIONS_CTE,
    POSITIONS_CTE,
    TRACKER_CTE,
    TRIAGE_CTE,
    WATCHLIST_CTE,
    _with,
)

ZONES_CTE = """
zones AS (
  SELECT feature_id, trim(name) AS zone,
    CASE WHEN len(rings[1]) > 0 AND rings[1][len(rings[1])] <> rings[1][1]
      THEN list_append(rings[1], rings[1][1]) ELSE rings[1] END AS ring
  FROM anchorages
),
edges AS (
  SELECT feature_id, zone, ring[i] AS p, ring[i + 1] AS q FROM zones, range(1, len(ring)) t(i)
)"""


def _placed(points: str) -> str:
    return f"""
crossings AS (
  SELECT pt.key, e.feature_id, e.zone,
    sum(CASE WHEN (e.p[2] > pt.lat) <> (e.q[2] > pt.lat)
      AND pt.lon < (e.q[1] - e.p[1]) * (pt.lat - e.p[2]) / (e.q[2] - e.p[2]) + e.p[1] THEN 1 ELSE 0 END) AS n
  FROM {points} pt CROSS JOIN edges e GROUP BY ALL
),
placed AS (
  SELECT key, arg_min(zone, feature_id) AS zone, min(feature_id) AS zone_id
  FROM crossings WHERE n % 2 = 1 GROUP BY key
)"""


READ_ZONES_SQL = _with(ZONES_CTE) + " SELECT feature_id, zone, ring FROM zones"
ZONE_OVERLAY_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, ZONES_CTE) + """,
pts AS (SELECT seq AS key, seq, imo, lat, lon FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL),""" + _placed(
    "pts"
)[1:] + """
SELECT pts.seq, pts.imo, pts.lat, pts.lon, placed.zone FROM pts LEFT JOIN placed ON pts.key = placed.key"""
ANCHORAGE_ROSTER_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, LAST_POSITIONS_CTE, ZONES_CTE) + """,
pts AS (SELECT imo AS key, imo, lat, lon FROM last_positions WHERE lat IS NOT NULL AND lon IS NOT NULL),""" + _placed(
    "pts"
)[1:] + """
SELECT z.feature_id, z.zone, count(p.key) AS vessels,
  coalesce(list_sort(list(p.key) FILTER (WHERE p.key IS NOT NULL)), []) AS imos
FROM zones z LEFT JOIN placed p ON p.zone_id = z.feature_id GROUP BY z.feature_id, z.zone"""

_PALETTE_LIST = "[" + ", ".join(f"'{c}'" for c in PALETTE) + "]"
PALETTE_CTE = f"""
palette AS (
  SELECT imei, CAST(row_number() OVER (ORDER BY first_seq, first_pos, imei) - 1 AS BIGINT) AS ordinal
  FROM (SELECT imei, arg_min(seq, (seq, pos)) AS first_seq, arg_min(pos, (seq, pos)) AS first_pos
        FROM tracker_fixes WHERE imei IS NOT NULL AND imei <> '' GROUP BY imei)
),
coloured AS (SELECT imei, ordinal, {_PALETTE_LIST}[ordinal % {len(PALETTE)} + 1] AS colour FROM palette)"""
ASSIGN_PALETTE_SQL = _with(TRIAGE_CTE, TRACKER_CTE, PALETTE_CTE) + " SELECT * FROM coloured"
UNION_FLEET_LAYERS_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, LAST_POSITIONS_CTE, TRACKER_CTE, PALETTE_CTE) + """,
last_trackers AS (
  SELECT * FROM tracker_fixes WHERE imei IS NOT NULL AND imei <> ''
  QUALIFY row_number() OVER (PARTITION BY imei ORDER BY seq DESC, pos DESC) = 1
)
SELECT 'tracker' AS kind, t.imei AS id, t.device_name AS name, t.lat, t.lon, t.direction AS angle, t.fix_time, c.colour
FROM last_trackers t LEFT JOIN coloured c USING (imei)
UNION ALL
SELECT 'vessel', CAST(imo AS VARCHAR), name, lat, lon, heading, fix_time, 'green' FROM last_positions"""
ZONE_DWELL_TIMES_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, ZONES_CTE) + """,
pts AS (SELECT seq AS key, seq, imo, fix_time, lat, lon FROM positions
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND imo IS NOT NULL AND fix_time IS NOT NULL),""" + _placed(
    "pts"
)[1:] + """,
fixes AS (SELECT pts.imo, pts.seq, pts.fix_time, placed.zone FROM pts LEFT JOIN placed ON pts.key = placed.key),
marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w IS NOT NULL AND lag(zone) OVER w IS NOT DISTINCT FROM zone THEN 0 ELSE 1 END AS new
  FROM fixes WINDOW w AS (PARTITION BY imo ORDER BY fix_time, seq)
),
runs AS (SELECT *, sum(new) OVER (PARTITION BY imo ORDER BY fix_time, seq ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT imo, any_value(zone) AS zone, min(fix_time) AS entered, max(fix_time) AS "left", count(*) AS fixes,
  epoch(max(fix_time) - min(fix_time)) / 60.0 AS dwell_minutes
FROM runs GROUP BY imo, run HAVING any_value(zone) IS NOT NULL"""


def _metres(lat: str, lon: str, lat2: str, lon2: str) -> str:
    half = (
        f"pow(sin(radians({lat2} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon}) / 2), 2)"
    )
    return f"(2 * 6371000 * asin(CASE WHEN {half} >= 1 THEN 1 ELSE sqrt({half}) END))"


TRACK_FIXES_CTE = """
track_fixes AS (
  SELECT * FROM (
    SELECT 'vessel' AS kind, CAST(imo AS VARCHAR) AS id, seq, 0 AS pos, fix_time, lat, lon FROM positions
    UNION ALL
    SELECT 'tracker', imei, seq, pos, fix_time, lat, lon FROM tracker_fixes
  ) WHERE id <> '' AND fix_time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)"""
DAILY_TRACKS_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, TRACKER_CTE, TRACK_FIXES_CTE) + f""",
used AS (
  SELECT *, CAST(fix_time AS DATE) AS day FROM track_fixes
  QUALIFY row_number() OVER (PARTITION BY kind, id, fix_time ORDER BY seq DESC, pos DESC) = 1
),
legs AS (
  SELECT *, {_metres('lat', 'lon', 'lag(lat) OVER w', 'lag(lon) OVER w')} AS leg
  FROM used WINDOW w AS (PARTITION BY kind, id, day ORDER BY fix_time)
)
SELECT kind, id, day, min(fix_time) AS start_time, max(fix_time) AS end_time, count(*) AS fixes,
  coalesce(sum(leg), 0) / 1000 AS distance_km, list([lon, lat] ORDER BY fix_time) AS track
FROM legs GROUP BY kind, id, day"""
BOAT_VESSEL_MEETINGS_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, TRACKER_CTE, TRACK_FIXES_CTE) + f""",
boats AS (SELECT DISTINCT id, fix_time, lat, lon FROM track_fixes WHERE kind = 'tracker'),
vessels AS (SELECT DISTINCT id, fix_time, lat, lon FROM track_fixes WHERE kind = 'vessel'),
near AS (
  SELECT b.id AS imei, CAST(v.id AS BIGINT) AS imo, b.fix_time, {_metres('b.lat', 'b.lon', 'v.lat', 'v.lon')} AS distance
  FROM boats b JOIN vessels v
    ON v.fix_time BETWEEN b.fix_time - INTERVAL 30 MINUTE AND b.fix_time + INTERVAL 30 MINUTE
)
SELECT imei, imo, CAST(fix_time AS DATE) AS day, min(fix_time) AS first_time, max(fix_time) AS last_time,
  count(DISTINCT fix_time) AS fixes, min(distance) AS min_distance_m
FROM near WHERE distance <= 1852 GROUP BY ALL"""

POSITION_JUMPS_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, TRACKER_CTE, AIS_CTE) + f""",
fixes AS (
  SELECT 'vessel' AS kind, CAST(imo AS VARCHAR) AS id, 'authority_position' AS feed, seq, 0 AS pos, fix_time, lat, lon FROM positions
  UNION ALL
  SELECT 'vessel', CAST(imo AS VARCHAR), 'ais', seq, pos, fix_time_utc + INTERVAL 8 HOUR, lat, lon FROM ais
  UNION ALL
  SELECT 'tracker', imei, 'tracker', seq, pos, fix_time, lat, lon FROM tracker_fixes
),
used AS (
  SELECT * FROM fixes WHERE id <> '' AND fix_time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY kind, id, fix_time ORDER BY seq DESC, pos DESC) = 1
),
pairs AS (
  SELECT kind, id, lag(fix_time) OVER w AS from_time, fix_time AS to_time, lag(feed) OVER w AS from_feed, feed AS to_feed,
    lag(seq) OVER w AS from_seq, seq AS to_seq, {_metres('lag(lat) OVER w', 'lag(lon) OVER w', 'lat', 'lon')} / 1000 AS distance_km
  FROM used WINDOW w AS (PARTITION BY kind, id ORDER BY fix_time)
)
SELECT *, distance_km / 1.852 / (epoch(to_time - from_time) / 3600) AS speed_knots FROM pairs
WHERE distance_km / 1.852 / (epoch(to_time - from_time) / 3600) > 50"""
ZONE_ENTRY_ALERTS_SQL = _with(CLASSIFIED_CTE, PUSHED_POSITIONS_CTE, WATCHLIST_CTE, ZONES_CTE) + """,
watched AS (
  SELECT DISTINCT o.tenant_id, p.imo FROM parsed p JOIN watch_requests w USING (request_id)
  JOIN owners o ON lower(trim(w.email)) = o.email_key WHERE p.valid
),
pts AS (SELECT seq AS key, * FROM pushed_positions SEMI JOIN watched USING (tenant_id, imo)
        WHERE lat IS NOT NULL AND lon IS NOT NULL),""" + _placed("pts")[1:] + """,
steps AS (
  SELECT pts.*, placed.zone, zone_id, lag(placed.zone) OVER w AS previous_zone, lag(zone_id) OVER w AS previous_id
  FROM pts LEFT JOIN placed USING (key) WINDOW w AS (PARTITION BY tenant_id, imo ORDER BY seq)
)
SELECT tenant_id, seq, received_at, imo, name, fix_time, lat, lon, zone, previous_zone
FROM steps WHERE zone_id IS NOT NULL AND previous_id IS DISTINCT FROM zone_id"""
