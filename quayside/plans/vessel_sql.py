"""SQL statements (DuckDB) stating what the jobs over pulled answers and watch requests return.

Each constant states in plain SQL what one job returns, over tables registered as views
under their own names. The tests run these statements next to the Spark jobs and compare
the rows. They are written for clarity, not speed: windows with ``row_number`` where the
Spark jobs use partial aggregation.
"""

from __future__ import annotations

from quayside.functions.purpose import NO_PURPOSE, PURPOSE_LABELS


def _wall(x: str) -> str:
    """Time rule: written date and clock, fraction and zone dropped."""
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN try_strptime("
        f"regexp_extract({x}, '{pattern}', 1) || ' ' || regexp_extract({x}, '{pattern}', 2),"
        " '%Y-%m-%d %H:%M:%S') END)"
    )


def _plain(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
        f" THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _imo(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{7}}') THEN CAST(trim({x}) AS BIGINT) END)"


def _txt(e: str, path: str) -> str:
    return f"json_extract_string({e}, '{path}')"


def _dbl(e: str, path: str) -> str:
    return (
        f"(CASE WHEN json_type({e}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        f" THEN CAST(json_extract_string({e}, '{path}') AS DOUBLE) END)"
    )


def _int(e: str, path: str, sql_type: str = "INTEGER") -> str:
    return (
        f"(CASE WHEN json_type({e}, '{path}') IN ('BIGINT', 'UBIGINT')"
        f" THEN TRY_CAST(json_extract_string({e}, '{path}') AS {sql_type}) END)"
    )


def purpose_labels_sql(x: str) -> str:
    parts = ", ".join(
        f"CASE WHEN string_split(coalesce({x}, ''), ',')[{i + 1}] = 'Y' THEN '{label}' END"
        for i, label in enumerate(PURPOSE_LABELS)
    )
    return f"coalesce(nullif(concat_ws(', ', {parts}), ''), '{NO_PURPOSE}')"


TRIAGE_CTE = """
triage AS (
  SELECT seq, feed, key, status, body, received_at,
    CASE
      WHEN status <> 200 THEN 'http_error'
      WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
      WHEN json_type(body) = 'OBJECT' AND TRY_CAST(json_extract_string(body, '$.code') AS DOUBLE) = 1006
        THEN 'rate_limited'
      WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'expired'
      WHEN feed = 'tracker' AND json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN feed <> 'tracker' AND json_type(body) <> 'ARRAY' THEN 'malformed'
      WHEN feed <> 'tracker' AND json_array_length(body) = 0 THEN 'empty'
      WHEN feed = 'tracker' AND (coalesce(json_type(body, '$.result'), 'NULL') = 'NULL'
        OR (json_type(body, '$.result') = 'ARRAY' AND json_array_length(body, '$.result') = 0)) THEN 'empty'
      ELSE 'ok'
    END AS label
  FROM responses
)"""

POSITIONS_CTE = f"""
pos_raw AS (
  SELECT seq, received_at, json_extract(body, '$[0]') AS e
  FROM triage WHERE feed = 'authority_position' AND label = 'ok'
),
positions AS (
  SELECT seq, received_at,
    {_imo(_txt('e', '$.vesselParticulars.imoNumber'))} AS imo,
    {_txt('e', '$.vesselParticulars.vesselName')} AS name,
    {_txt('e', '$.vesselParticulars.callSign')} AS call_sign,
    {_txt('e', '$.vesselParticulars.flag')} AS flag,
    {_dbl('e', '$.vesselParticulars.vesselLength')} AS length,
    {_dbl('e', '$.vesselParticulars.vesselBreadth')} AS breadth,
    {_dbl('e', '$.vesselParticulars.vesselDepth')} AS depth,
    {_txt('e', '$.vesselParticulars.vesselType')} AS vessel_type,
    {_dbl('e', '$.vesselParticulars.grossTonnage')} AS gross_tonnage,
    {_dbl('e', '$.vesselParticulars.netTonnage')} AS net_tonnage,
    {_dbl('e', '$.vesselParticulars.deadweight')} AS deadweight,
    {_txt('e', '$.vesselParticulars.mmsiNumber')} AS mmsi,
    {_int('e', '$.vesselParticulars.yearBuilt')} AS year_built,
    {_dbl('e', '$.latitude')} AS lat_rad,
    {_dbl('e', '$.longitude')} AS lon_rad,
    {_dbl('e', '$.latitudeDegrees')} AS lat,
    {_dbl('e', '$.longitudeDegrees')} AS lon,
    {_dbl('e', '$.speed')} AS speed,
    {_dbl('e', '$.course')} AS course,
    {_dbl('e', '$.heading')} AS heading,
    {_wall(_txt('e', '$.timeStamp'))} AS fix_time
  FROM pos_raw
)"""


def _elements_cte(name: str, feed: str, *keep: str) -> str:
    cols = ", ".join(keep)
    return f"""
{name}_idx AS (
  SELECT {cols}, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM triage WHERE feed = '{feed}' AND label = 'ok'
),
{name}_raw AS (
  SELECT {cols}, CAST(pos AS INTEGER) AS pos, json_extract(body, pos) AS e FROM {name}_idx
)"""


DECLARATIONS_CTE = _elements_cte("decl", "declaration", "seq", "received_at") + f""",
declarations AS (
  SELECT seq, pos, received_at,
    {_imo(_txt('e', '$.vesselParticulars.imoNumber'))} AS imo,
    {_txt('e', '$.vesselParticulars.vesselName')} AS name,
    {_txt('e', '$.vesselParticulars.callSign')} AS call_sign,
    {_txt('e', '$.vesselParticulars.flag')} AS flag,
    {_txt('e', '$.location')} AS location,
    {_txt('e', '$.grid')} AS grid,
    {_txt('e', '$.purpose')} AS purpose,
    {_txt('e', '$.agent')} AS agent,
    {_wall(_txt('e', '$.reportedArrivalTime'))} AS reported_arrival
  FROM decl_raw
)"""

ARRIVALS_CTE = _elements_cte("arr", "arrivals", "seq") + f""",
arrivals AS (
  SELECT seq, pos,
    {_imo(_txt('e', '$.vesselParticulars.imoNumber'))} AS imo,
    {_txt('e', '$.vesselParticulars.vesselName')} AS name,
    {_txt('e', '$.vesselParticulars.callSign')} AS call_sign,
    {_txt('e', '$.vesselParticulars.flag')} AS flag,
    {_wall(_txt('e', '$.duetoArriveTime'))} AS eta_authority,
    {_txt('e', '$.locationFrom')} AS location_from,
    {_txt('e', '$.locationTo')} AS destination_authority
  FROM arr_raw
)"""

DEPARTURES_CTE = _elements_cte("dep", "departures", "seq") + f""",
departures AS (
  SELECT seq, pos,
    {_imo(_txt('e', '$.vesselParticulars.imoNumber'))} AS imo,
    {_txt('e', '$.vesselParticulars.vesselName')} AS name,
    {_txt('e', '$.vesselParticulars.callSign')} AS call_sign,
    {_txt('e', '$.vesselParticulars.flag')} AS flag,
    {_wall(_txt('e', '$.dueToDepart'))} AS etd_authority
  FROM dep_raw
)"""

_AIS_IMO = _int("e", "$.AIS.IMO", "BIGINT")
AIS_CTE = _elements_cte("ais", "ais", "seq") + f""",
ais AS (
  SELECT seq, pos,
    {_int('e', '$.AIS.MMSI', 'BIGINT')} AS mmsi,
    (CASE WHEN {_AIS_IMO} BETWEEN 1000000 AND 9999999 THEN {_AIS_IMO} END) AS imo,
    {_txt('e', '$.AIS.NAME')} AS name,
    {_txt('e', '$.AIS.CALLSIGN')} AS call_sign,
    {_dbl('e', '$.AIS.LATITUDE')} AS lat,
    {_dbl('e', '$.AIS.LONGITUDE')} AS lon,
    {_dbl('e', '$.AIS.COURSE')} AS course,
    {_dbl('e', '$.AIS.SPEED')} AS speed,
    {_int('e', '$.AIS.HEADING')} AS heading,
    {_txt('e', '$.AIS.DESTINATION')} AS destination_ais,
    {_dbl('e', '$.AIS.DISTANCE_REMAINING')} AS distance_remaining,
    {_plain("regexp_replace(" + _txt('e', '$.AIS.TIMESTAMP') + ", ' UTC$', '')")} AS fix_time_utc,
    {_plain(_txt('e', '$.AIS.ETA'))} AS eta_utc
  FROM ais_raw
  WHERE json_type(e, '$.AIS') = 'OBJECT'
)"""

TRACKER_CTE = f"""
trk_idx AS (
  SELECT seq, body, unnest(range(CAST(json_array_length(body, '$.result') AS BIGINT))) AS pos
  FROM triage WHERE feed = 'tracker' AND label = 'ok' AND json_type(body, '$.result') = 'ARRAY'
),
trk_raw AS (
  SELECT seq, CAST(pos AS INTEGER) AS pos, json_extract(json_extract(body, '$.result'), pos) AS e FROM trk_idx
),
tracker_fixes AS (
  SELECT seq, pos,
    trim({_txt('e', '$.imei')}) AS imei,
    {_txt('e', '$.deviceName')} AS device_name,
    {_dbl('e', '$.lat')} AS lat,
    {_dbl('e', '$.lng')} AS lon,
    (CASE WHEN regexp_full_match({_txt('e', '$.direction')}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
      THEN TRY_CAST(trim({_txt('e', '$.direction')}) AS DOUBLE) END) AS direction,
    {_wall(_txt('e', '$.gpsTime'))} AS fix_time
  FROM trk_raw
)"""

LAST_POSITIONS_CTE = """
last_positions AS (
  SELECT * FROM positions WHERE imo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY imo ORDER BY seq DESC) = 1
)"""

LATEST_DECLARATION_CTE = f"""
decl_picks AS (
  SELECT * FROM declarations WHERE reported_arrival IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY reported_arrival DESC, pos ASC) = 1
),
latest_decl AS (
  SELECT imo, seq, pos, name, call_sign, flag, location, grid, purpose,
    {purpose_labels_sql('purpose')} AS purpose_labels, agent, reported_arrival
  FROM decl_picks WHERE imo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY imo ORDER BY seq DESC) = 1
)"""

LATEST_AIS_CTE = """
latest_ais AS (
  SELECT seq, pos, mmsi, imo, name, call_sign, lat, lon, course, speed, heading, destination_ais,
    distance_remaining, fix_time_utc, eta_utc,
    fix_time_utc + INTERVAL 8 HOUR AS fix_time, eta_utc + INTERVAL 8 HOUR AS eta_ais
  FROM ais WHERE imo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY imo ORDER BY seq DESC, pos DESC) = 1
)"""

SCHEDULE_CTE = """
arr_latest AS (SELECT * FROM arrivals WHERE seq = (SELECT max(seq) FROM arrivals)),
dep_latest AS (SELECT * FROM departures WHERE seq = (SELECT max(seq) FROM departures)),
schedule AS (
  SELECT a.seq AS arrival_seq, a.pos AS arrival_pos, d.pos AS departure_pos, a.imo, a.name,
    a.call_sign, a.flag, a.eta_authority, d.etd_authority, a.location_from, a.destination_authority
  FROM arr_latest a LEFT JOIN dep_latest d ON a.imo = d.imo
)"""

SNAPSHOT_CTE = """
snapshot AS (
  SELECT p.*, d.location, d.grid, d.purpose_labels, d.agent, d.reported_arrival
  FROM last_positions p JOIN latest_decl d ON p.imo = d.imo
)"""

AIS_SCHEDULE_CTE = """
ais_schedule AS (
  SELECT a.imo, a.name, a.destination_ais, s.destination_authority, a.eta_ais, s.eta_authority,
    s.etd_authority, a.call_sign, a.speed, a.fix_time, a.lat, a.lon, a.heading, s.arrival_pos, s.departure_pos
  FROM latest_ais a LEFT JOIN schedule s ON a.imo = s.imo
)"""

WATCHLIST_CTE = """
tokens AS (
  SELECT DISTINCT request_id, trim(tok) AS token
  FROM (SELECT request_id, unnest(string_split(imo_list, ',')) AS tok FROM watch_requests)
  WHERE trim(tok) <> ''
),
parsed AS (
  SELECT request_id, token,
    CASE WHEN regexp_full_match(token, '[0-9]{7}') THEN CAST(token AS BIGINT) END AS imo,
    regexp_full_match(token, '[0-9]{7}') AS valid
  FROM tokens
),
watch AS (SELECT DISTINCT request_id, imo FROM parsed WHERE valid)"""

FOUND_CTE = f"""
found AS (
  SELECT DISTINCT {_imo('key')} AS imo FROM triage
  WHERE feed = 'authority_position' AND label = 'ok' AND {_imo('key')} IS NOT NULL
),
missing AS (
  SELECT w.request_id, w.imo FROM watch w WHERE w.imo NOT IN (SELECT imo FROM found)
)"""

FLEET_CTE = """
fleet AS (
  SELECT coalesce(a.imo, s.imo) AS imo,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN s.name ELSE a.name END AS name,
    a.destination_ais, a.destination_authority, a.eta_ais, a.eta_authority, a.etd_authority,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN s.call_sign ELSE a.call_sign END AS call_sign,
    s.flag,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN s.speed ELSE a.speed END AS speed,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN s.fix_time ELSE a.fix_time END AS fix_time,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN s.lat ELSE a.lat END AS lat,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN s.lon ELSE a.lon END AS lon,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN s.heading ELSE CAST(a.heading AS DOUBLE) END AS heading,
    CASE WHEN s.imo IS NOT NULL AND s.lon IS NOT NULL THEN 'authority' ELSE 'ais' END AS source
  FROM ais_schedule a FULL OUTER JOIN snapshot s ON a.imo = s.imo
)"""

BOARD_CTE = """
board AS (
  SELECT coalesce(a.imo, s.imo) AS imo, a.name, a.destination_ais, a.eta_utc AS eta_ais, s.eta_authority,
    s.etd_authority, a.call_sign, s.flag, a.speed, a.fix_time_utc AS fix_time
  FROM latest_ais a FULL OUTER JOIN schedule s ON a.imo = s.imo
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_RESPONSE_FEEDS = (TRIAGE_CTE, POSITIONS_CTE, DECLARATIONS_CTE, ARRIVALS_CTE, DEPARTURES_CTE, AIS_CTE)
_VESSEL = _RESPONSE_FEEDS + (
    LAST_POSITIONS_CTE, LATEST_DECLARATION_CTE, LATEST_AIS_CTE, SCHEDULE_CTE, SNAPSHOT_CTE, AIS_SCHEDULE_CTE,
)

TRIAGE_RESPONSES_SQL = _with(TRIAGE_CTE) + " SELECT seq, feed, key, label FROM triage"
READ_POSITIONS_SQL = _with(TRIAGE_CTE, POSITIONS_CTE) + " SELECT * FROM positions"
READ_DECLARATIONS_SQL = _with(TRIAGE_CTE, DECLARATIONS_CTE) + " SELECT * FROM declarations"
READ_ARRIVALS_SQL = _with(TRIAGE_CTE, ARRIVALS_CTE) + " SELECT * FROM arrivals"
READ_DEPARTURES_SQL = _with(TRIAGE_CTE, DEPARTURES_CTE) + " SELECT * FROM departures"
READ_AIS_SQL = _with(TRIAGE_CTE, AIS_CTE) + " SELECT * FROM ais"
READ_TRACKER_FIXES_SQL = _with(TRIAGE_CTE, TRACKER_CTE) + " SELECT * FROM tracker_fixes"
VALIDATE_IDS_SQL = f"""
SELECT key, {_imo('key')} AS imo, {_imo('key')} IS NOT NULL AS valid
FROM (SELECT DISTINCT key FROM responses WHERE feed IN ('authority_position', 'declaration'))"""
FEED_HEALTH_HOURLY_SQL = _with(TRIAGE_CTE) + """
SELECT feed, timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour, label, count(*) AS responses
FROM triage GROUP BY ALL"""
RETRIED_RESPONSES_SQL = """
SELECT feed, key, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM responses WHERE status = 200 GROUP BY feed, key, body HAVING count(*) >= 2"""
KEEP_LAST_POSITIONS_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, LAST_POSITIONS_CTE) + " SELECT * FROM last_positions"
LATEST_DECLARATION_SQL = _with(TRIAGE_CTE, DECLARATIONS_CTE, LATEST_DECLARATION_CTE) + " SELECT * FROM latest_decl"
DECODE_PURPOSE_SQL = _with(TRIAGE_CTE, DECLARATIONS_CTE) + (
    f" SELECT seq, pos, purpose, {purpose_labels_sql('purpose')} AS purpose_labels FROM declarations"
)
LOCALIZE_AIS_TIMES_SQL = _with(TRIAGE_CTE, AIS_CTE) + """
SELECT seq, pos, imo, fix_time_utc + INTERVAL 8 HOUR AS fix_time, eta_utc + INTERVAL 8 HOUR AS eta_ais FROM ais"""
LATEST_AIS_FIX_SQL = _with(TRIAGE_CTE, AIS_CTE, LATEST_AIS_CTE) + " SELECT * FROM latest_ais"
LATEST_TRACKER_FIX_SQL = _with(TRIAGE_CTE, TRACKER_CTE) + """
SELECT * FROM tracker_fixes WHERE imei IS NOT NULL AND imei <> ''
QUALIFY row_number() OVER (PARTITION BY imei ORDER BY seq DESC, pos DESC) = 1"""
PORT_SCHEDULE_SQL = _with(TRIAGE_CTE, ARRIVALS_CTE, DEPARTURES_CTE, SCHEDULE_CTE) + " SELECT * FROM schedule"
VESSEL_SNAPSHOT_SQL = _with(*_VESSEL) + " SELECT * FROM snapshot"
AIS_WITH_SCHEDULE_SQL = _with(*_VESSEL) + " SELECT * FROM ais_schedule"
SNAPSHOT_WITH_SCHEDULE_SQL = _with(*_VESSEL) + """
SELECT v.name, v.call_sign, v.imo, v.mmsi, v.lat, v.lon, s.eta_authority, s.etd_authority,
  s.destination_authority, v.course, v.speed, v.heading, v.fix_time, s.arrival_pos, s.departure_pos
FROM snapshot v LEFT JOIN schedule s ON v.imo = s.imo"""
SCHEDULE_WITH_DECLARATIONS_SQL = _with(*_VESSEL) + """
SELECT s.eta_authority, s.location_from, s.destination_authority, s.name, s.call_sign, s.imo, s.flag,
  s.etd_authority, d.location, d.grid, d.purpose_labels, d.agent, d.reported_arrival, s.arrival_pos, s.departure_pos
FROM schedule s LEFT JOIN latest_decl d ON s.imo = d.imo"""
PARSE_WATCHLIST_SQL = _with(WATCHLIST_CTE) + " SELECT * FROM parsed"
MISSING_VESSELS_SQL = _with(TRIAGE_CTE, WATCHLIST_CTE, FOUND_CTE) + " SELECT * FROM missing"
WATCHLIST_COVERAGE_SQL = _with(TRIAGE_CTE, WATCHLIST_CTE, FOUND_CTE) + """
SELECT p.request_id, count(*) AS tokens, count(*) FILTER (WHERE NOT valid) AS invalid,
  count(DISTINCT imo) AS watched,
  count(DISTINCT imo) - coalesce(max(m.n), 0) AS found, coalesce(max(m.n), 0) AS missing
FROM parsed p LEFT JOIN (SELECT request_id, count(*) AS n FROM missing GROUP BY 1) m USING (request_id)
GROUP BY p.request_id"""
FLEET_PICTURES_BY_REQUEST_SQL = _with(*_VESSEL, WATCHLIST_CTE, FLEET_CTE) + """
SELECT w.request_id, f.* FROM watch w JOIN fleet f ON w.imo = f.imo"""
ETA_BOARDS_BY_REQUEST_SQL = _with(*_VESSEL, WATCHLIST_CTE, BOARD_CTE) + """
SELECT w.request_id, b.* FROM watch w JOIN board b ON w.imo = b.imo"""
_FIRST_REQUEST = "(SELECT min(request_id) FROM watch_requests)"
FLEET_PICTURE_SQL = _with(*_VESSEL, WATCHLIST_CTE, FLEET_CTE) + f"""
SELECT f.* FROM fleet f WHERE f.imo IN (SELECT imo FROM watch WHERE request_id = {_FIRST_REQUEST})"""
ETA_BOARD_SQL = _with(*_VESSEL, WATCHLIST_CTE, BOARD_CTE) + f"""
SELECT b.* FROM board b WHERE b.imo IN (SELECT imo FROM watch WHERE request_id = {_FIRST_REQUEST})"""
VESSEL_MAP_SNAPSHOT_SQL = _with(*_VESSEL, WATCHLIST_CTE) + f"""
SELECT v.* FROM snapshot v WHERE v.imo IN (SELECT imo FROM watch WHERE request_id = {_FIRST_REQUEST})"""
FILTER_WATCHLIST_SQL = _with(TRIAGE_CTE, POSITIONS_CTE, WATCHLIST_CTE) + f"""
SELECT p.* FROM positions p WHERE p.imo IN (SELECT imo FROM watch WHERE request_id = {_FIRST_REQUEST})"""
_LATEST_ARRIVALS_START = """
(SELECT strptime(split_part(arg_max(key, seq), '/', 1), '%Y-%m-%d %H:%M')
 FROM triage WHERE feed = 'arrivals' AND label = 'ok')"""
FILTER_HORIZON_SQL = _with(TRIAGE_CTE, ARRIVALS_CTE) + f"""
SELECT * FROM arrivals
WHERE eta_authority >= {_LATEST_ARRIVALS_START}
  AND eta_authority < {_LATEST_ARRIVALS_START} + INTERVAL 99 HOUR"""
_BOARD_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ("imo", "eta_authority", "etd_authority", "eta_ais", "fix_time", "name", "call_sign", "flag",
              "destination_ais", "speed")
)
REPORT_PAGE_SQL = _with(*_VESSEL, WATCHLIST_CTE, BOARD_CTE) + f""",
mine AS (SELECT b.* FROM board b WHERE b.imo IN (SELECT imo FROM watch WHERE request_id = {_FIRST_REQUEST}))
SELECT CAST(row_number() OVER (ORDER BY {_BOARD_ORDER}) AS BIGINT) AS row_no, * FROM mine
QUALIFY row_no <= 10"""
REPORT_SEARCH_SQL = ETA_BOARD_SQL
BOARD_CSV_EXPORT_SQL = ETA_BOARD_SQL


def _identity(feed: str, table: str, field: str) -> str:
    value = f"trim(regexp_replace(lower(CAST({field} AS VARCHAR)), ' +', ' ', 'g'))"
    return f"SELECT imo, '{field}' AS field, {value} AS value, '{feed}' AS feed, seq FROM {table}"


_IDENTITY_TABLES = {
    "authority_position": ("positions", ["name", "call_sign", "flag", "mmsi"]),
    "declaration": ("declarations", ["name", "call_sign", "flag"]),
    "arrivals": ("arrivals", ["name", "call_sign", "flag"]),
    "departures": ("departures", ["name", "call_sign", "flag"]),
    "ais": ("ais", ["name", "call_sign", "mmsi"]),
}
VESSEL_IDENTITIES_SQL = _with(*_RESPONSE_FEEDS) + f"""
SELECT imo, field, value, list_sort(list(DISTINCT feed)) AS feeds, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({' UNION ALL '.join(_identity(feed, table, f) for feed, (table, fields) in _IDENTITY_TABLES.items() for f in fields)})
WHERE imo IS NOT NULL AND value <> '' GROUP BY imo, field, value"""
