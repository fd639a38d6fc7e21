"""SQL statements (DuckDB) stating what the jobs over pushed messages, tenants and the exchange return.

Each constant states in plain SQL what one job returns, over tables registered as views
under their own names; the tests compare them with the Spark jobs.
"""

from __future__ import annotations

from quayside.plans.vessel_sql import (
    AIS_CTE,
    ARRIVALS_CTE,
    POSITIONS_CTE,
    TRACKER_CTE,
    TRIAGE_CTE,
    WATCHLIST_CTE,
    _dbl,
    _imo,
    _int,
    _txt,
    _wall,
    _with,
    purpose_labels_sql,
    DECLARATIONS_CTE,
)

CLASSIFIED_CTE = """
owners AS (SELECT lower(trim(email)) AS email_key, min(tenant_id) AS tenant_id FROM tenants GROUP BY 1),
routed AS (
  SELECT DISTINCT m.seq, m.email, m.dataset, m.body, m.received_at, o.tenant_id
  FROM messages m LEFT JOIN owners o ON lower(trim(m.email)) = o.email_key
),
classified AS (
  SELECT *,
    CASE
      WHEN tenant_id IS NULL THEN 'unknown_tenant'
      WHEN dataset NOT IN ('vessel_current_position', 'vessel_movement', 'pilotage_service', 'vessel_due_to_arrive')
        THEN 'unknown_dataset'
      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT'
        OR coalesce(json_type(body, '$.payload'), 'NULL') <> 'ARRAY' THEN 'malformed'
      WHEN json_array_length(body, '$.payload') = 0 THEN 'empty_payload'
    END AS reason
  FROM routed
)"""

PUSHED_POSITIONS_CTE = f"""
pp_raw AS (
  SELECT tenant_id, seq, received_at, json_extract(body, '$.payload[#-1]') AS it
  FROM classified WHERE dataset = 'vessel_current_position' AND reason IS NULL
),
pushed_positions AS (
  SELECT tenant_id, seq, received_at,
    {_txt('it', '$.vessel_particulars[0].vessel_nm')} AS name,
    {_imo(_txt('it', '$.vessel_particulars[0].vessel_imo_no'))} AS imo,
    {_txt('it', '$.vessel_particulars[0].vessel_call_sign')} AS call_sign,
    {_txt('it', '$.vessel_particulars[0].vessel_flag')} AS flag,
    {_txt('it', '$.vessel_type')} AS vessel_type,
    {_txt('it', '$.vessel_mmsi_number')} AS mmsi,
    {_int('it', '$.vessel_year_built')} AS year_built,
    {_wall(_txt('it', '$.vessel_time_stamp'))} AS fix_time,
    {_dbl('it', '$.vessel_length')} AS length,
    {_dbl('it', '$.vessel_depth')} AS depth,
    {_dbl('it', '$.vessel_grosstonnage')} AS gross_tonnage,
    {_dbl('it', '$.vessel_nettonnage')} AS net_tonnage,
    {_dbl('it', '$.vessel_deadweight')} AS deadweight,
    {_dbl('it', '$.vessel_latitude')} AS lat_rad,
    {_dbl('it', '$.vessel_longitude')} AS lon_rad,
    {_dbl('it', '$.vessel_latitude_degrees')} AS lat,
    {_dbl('it', '$.vessel_longitude_degrees')} AS lon,
    {_dbl('it', '$.vessel_speed')} AS speed,
    {_dbl('it', '$.vessel_course')} AS course,
    {_dbl('it', '$.vessel_heading')} AS heading
  FROM pp_raw
)"""

MOVEMENTS_CTE = f"""
mv_raw AS (
  SELECT tenant_id, seq, received_at, json_extract(body, '$.payload[#-1]') AS it
  FROM classified WHERE dataset = 'vessel_movement' AND reason IS NULL
),
movements AS (
  SELECT tenant_id, seq, received_at,
    {_imo(_txt('it', '$.vm_vessel_particulars[0].vessel_imo_no'))} AS imo,
    {_txt('it', '$.vm_vessel_particulars[0].vessel_nm')} AS name,
    {_txt('it', '$.vm_vessel_particulars[0].vessel_call_sign')} AS call_sign,
    {_txt('it', '$.vm_vessel_particulars[0].vessel_flag')} AS flag,
    {_txt('it', '$.vm_vessel_location_from')} AS location_from,
    {_txt('it', '$.vm_vessel_location_to')} AS location_to,
    {_txt('it', '$.vm_vessel_movement_height')} AS height,
    {_txt('it', '$.vm_vessel_movement_type')} AS movement_type,
    {_wall(_txt('it', '$.vm_vessel_movement_start_dt'))} AS start_time,
    {_wall(_txt('it', '$.vm_vessel_movement_end_dt'))} AS end_time,
    {_txt('it', '$.vm_vessel_movement_status')} AS status,
    {_txt('it', '$.vm_vessel_movement_draft')} AS draft
  FROM mv_raw
)"""

PILOTAGE_CTE = f"""
pl_raw AS (
  SELECT tenant_id, seq, received_at, json_extract(body, '$.payload[#-1]') AS it
  FROM classified WHERE dataset = 'pilotage_service' AND reason IS NULL
),
pilotage AS (
  SELECT tenant_id, seq, received_at,
    {_wall(_txt('it', '$.pilotage_cst_dt_time'))} AS cst_time,
    {_wall(_txt('it', '$.pilotage_arrival_dt_time'))} AS arrival_time,
    {_wall(_txt('it', '$.pilotage_onboard_dt_time'))} AS onboard_time,
    {_wall(_txt('it', '$.pilotage_start_dt_time'))} AS start_time,
    {_wall(_txt('it', '$.pilotage_end_dt_time'))} AS end_time,
    {_txt('it', '$.pilotage_nm')} AS name,
    {_imo(_txt('it', '$.pilotage_imo'))} AS imo,
    {_txt('it', '$.pilotage_loc_to_code')} AS loc_to_code,
    {_txt('it', '$.pilotage_loc_from_code')} AS loc_from_code
  FROM pl_raw
)"""

DUE_CTE = f"""
due_idx AS (
  SELECT tenant_id, seq, received_at, body,
    unnest(range(CAST(json_array_length(body, '$.payload') AS BIGINT))) AS pos
  FROM classified WHERE dataset = 'vessel_due_to_arrive' AND reason IS NULL
),
due_raw AS (
  SELECT tenant_id, seq, received_at, CAST(pos AS INTEGER) AS pos,
    json_extract(json_extract(body, '$.payload'), pos) AS it
  FROM due_idx
),
due_arrivals AS (
  SELECT tenant_id, seq, pos, received_at,
    {_imo(_txt('it', '$.vda_vessel_particulars[0].vessel_imo_no'))} AS imo,
    {_txt('it', '$.vda_vessel_particulars[0].vessel_nm')} AS name,
    {_txt('it', '$.vda_vessel_particulars[0].vessel_call_sign')} AS call_sign,
    {_txt('it', '$.vda_vessel_particulars[0].vessel_flag')} AS flag,
    {_wall(_txt('it', '$.vda_vessel_due_to_arrive_dt'))} AS due_time,
    {_txt('it', '$.vda_vessel_location_from')} AS location_from,
    {_txt('it', '$.vda_vessel_location_to')} AS location_to,
    {_txt('it', '$.vda_vessel_due_to_arrive_dt')} AS due_text
  FROM due_raw
)"""

LATEST_PUSHED_CTE = """
latest_pushed AS (
  SELECT tenant_id, imo, seq, name, fix_time, lat, lon, speed, course, heading
  FROM pushed_positions WHERE imo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant_id, imo ORDER BY seq DESC) = 1
)"""

ROUTE_TENANTS_SQL = _with(CLASSIFIED_CTE) + " SELECT DISTINCT seq, email, dataset, tenant_id FROM routed"
MESSAGE_QUARANTINE_SQL = _with(CLASSIFIED_CTE) + """
SELECT DISTINCT seq, email, dataset, reason FROM classified WHERE reason IS NOT NULL"""
INGEST_POSITIONS_SQL = _with(CLASSIFIED_CTE, PUSHED_POSITIONS_CTE) + " SELECT * FROM pushed_positions"
INGEST_MOVEMENTS_SQL = _with(CLASSIFIED_CTE, MOVEMENTS_CTE) + " SELECT * FROM movements"
INGEST_PILOTAGE_SQL = _with(CLASSIFIED_CTE, PILOTAGE_CTE) + " SELECT * FROM pilotage"
INGEST_DUE_ARRIVALS_SQL = _with(CLASSIFIED_CTE, DUE_CTE) + " SELECT * EXCLUDE (due_text) FROM due_arrivals"
NORMALIZE_ISO_TIMES_SQL = _with(CLASSIFIED_CTE, DUE_CTE) + " SELECT seq, pos, due_text, due_time FROM due_arrivals"
STREAM_LATEST_POSITIONS_SQL = _with(CLASSIFIED_CTE, PUSHED_POSITIONS_CTE, LATEST_PUSHED_CTE) + " SELECT * FROM latest_pushed"
POSITIONS_WITH_MOVEMENTS_SQL = _with(CLASSIFIED_CTE, PUSHED_POSITIONS_CTE, LATEST_PUSHED_CTE, MOVEMENTS_CTE) + """
SELECT coalesce(p.tenant_id, m.tenant_id) AS tenant_id, coalesce(p.imo, m.imo) AS imo, p.seq AS position_seq,
  p.fix_time, p.lat, p.lon, m.seq AS movement_seq, m.movement_type, m.start_time, m.end_time,
  m.location_from, m.location_to, m.status
FROM latest_pushed p FULL OUTER JOIN movements m ON p.tenant_id = m.tenant_id AND p.imo = m.imo"""
REGISTER_TENANTS_SQL = """
WITH s AS (SELECT seq, lower(trim(email)) AS email, participant_id FROM signups),
known AS (SELECT DISTINCT lower(trim(email)) AS email FROM tenants),
firsts AS (SELECT email, min(seq) AS first_seq FROM s GROUP BY 1)
SELECT s.seq, s.email, s.participant_id,
  CASE WHEN s.email IN (SELECT email FROM known) THEN 'exists'
       WHEN s.seq = f.first_seq THEN 'added' ELSE 'repeat' END AS outcome
FROM s JOIN firsts f USING (email)"""
PULL_DATES_SQL = """
SELECT request_id, CAST(o AS INTEGER) AS offset,
  CAST(CAST(timezone('UTC', requested_at) + INTERVAL 8 HOUR AS DATE) + CAST(o AS INTEGER) AS DATE) AS pull_date
FROM watch_requests, range(3) t(o)"""
PULL_REQUEST_OUTBOX_SQL = _with(WATCHLIST_CTE) + """,
owners AS (SELECT lower(trim(email)) AS email_key, min(tenant_id) AS tenant_id FROM tenants GROUP BY 1),
reqs AS (
  SELECT w.request_id, w.requested_at, coalesce(t.provider_id, 'default-provider') AS provider_id,
    t.participant_id AS on_behalf_of
  FROM watch_requests w JOIN owners o ON lower(trim(w.email)) = o.email_key JOIN tenants t ON t.tenant_id = o.tenant_id
),
kinds(dataset, parameter) AS (VALUES ('vessel_current_position', 'vessel_imo_no'),
  ('vessel_movement', 'vessel_imo_no'), ('pilotage_service', 'pilotage_imo'))
SELECT r.request_id, k.dataset, k.parameter, CAST(w.imo AS VARCHAR) AS value, r.provider_id, r.on_behalf_of
FROM reqs r JOIN watch w ON w.request_id = r.request_id CROSS JOIN kinds k
UNION ALL
SELECT request_id, 'vessel_due_to_arrive', 'vda_vessel_due_to_arrive_dt',
  strftime(CAST(timezone('UTC', requested_at) + INTERVAL 8 HOUR AS DATE) + 2, '%Y-%m-%d'), provider_id, on_behalf_of
FROM reqs"""
PARTICIPANT_DIRECTORY_SQL = """
WITH p AS (
  SELECT config_id, CAST(i AS INTEGER) AS i, json_extract(body, '$.data.produces[' || i || ']') AS item
  FROM exchange_configs, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(body, '$.data.produces'), 0) AS BIGINT))) AS i)
),
t AS (
  SELECT config_id, i, CAST(j AS INTEGER) AS j, json_extract_string(item, '$.id') AS data_element,
    json_extract(item, '$.to[' || j || ']') AS e
  FROM p, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(item, '$.to'), 0) AS BIGINT))) AS j)
),
entries AS (
  SELECT config_id, i, j, json_extract_string(e, '$.name') AS name,
    {'id': json_extract_string(e, '$.id'), 'name': json_extract_string(e, '$.name'),
     'data_element': data_element, 'system_id': json_extract_string(e, '$.systems[0].id')} AS entry
  FROM t
)
SELECT config_id, name, list(entry ORDER BY i, j) AS entries, (list(entry ORDER BY i, j))[-1].id AS recipient_id
FROM entries GROUP BY config_id, name"""
LOAD_POSITION_TABLE_SQL = _with(TRIAGE_CTE, POSITIONS_CTE) + " SELECT * FROM positions"
STREAM_POSITION_LANDING_SQL = LOAD_POSITION_TABLE_SQL
STREAM_LATEST_AUTHORITY_FIXES_SQL = _with(TRIAGE_CTE, POSITIONS_CTE) + """
SELECT * FROM positions WHERE imo IS NOT NULL QUALIFY row_number() OVER (PARTITION BY imo ORDER BY seq DESC) = 1"""
STREAM_LATEST_TRACKER_FIXES_SQL = _with(TRIAGE_CTE, TRACKER_CTE) + """
SELECT * FROM tracker_fixes WHERE imei IS NOT NULL AND imei <> ''
QUALIFY row_number() OVER (PARTITION BY imei ORDER BY seq DESC, pos DESC) = 1"""
LOAD_DECLARATION_TABLE_SQL = _with(TRIAGE_CTE, DECLARATIONS_CTE) + f"""
SELECT seq, pos, received_at, imo, name, call_sign, flag, location, grid,
  {purpose_labels_sql('purpose')} AS purpose_labels, agent, reported_arrival
FROM declarations WHERE reported_arrival IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY reported_arrival DESC, pos ASC) = 1"""
QUARANTINE_DAILY_SQL = _with(CLASSIFIED_CTE) + """
SELECT lower(trim(email)) AS email, CAST(timezone('UTC', received_at) AS DATE) AS day, reason, count(*) AS messages
FROM (SELECT DISTINCT seq, email, reason, received_at FROM classified WHERE reason IS NOT NULL)
GROUP BY ALL"""
REFRESH_TENANT_SNAPSHOT_SQL = _with(CLASSIFIED_CTE, PUSHED_POSITIONS_CTE) + """,
bounds AS (SELECT min(tenant_id) AS t, max(received_at) - INTERVAL 168 HOUR AS c FROM pushed_positions)
SELECT p.* FROM pushed_positions p, bounds
WHERE p.tenant_id <> bounds.t OR p.received_at >= bounds.c"""


def _forecast(eta: str) -> str:
    """The last forecast that landed in the 99 hours before each arrival."""
    return f"""
last_{eta} AS (
  SELECT a.tenant_id, a.imo, a.arrived, f.{eta}
  FROM arrived a JOIN {eta}_forecasts f ON a.imo = f.imo AND f.landed >= a.arrived - INTERVAL 99 HOUR AND f.landed < a.arrived
  QUALIFY row_number() OVER (PARTITION BY a.tenant_id, a.imo, a.arrived ORDER BY f.seq DESC, f.pos DESC) = 1
)"""


_LANDED = "timezone('UTC', r.received_at) + INTERVAL 8 HOUR AS landed"
ETA_ACCURACY_SQL = _with(CLASSIFIED_CTE, MOVEMENTS_CTE, TRIAGE_CTE, ARRIVALS_CTE, AIS_CTE) + f""",
arrived AS (
  SELECT DISTINCT tenant_id, imo, end_time AS arrived FROM movements
  WHERE movement_type = 'ARRIVAL' AND status = 'COMPLETED' AND imo IS NOT NULL AND end_time IS NOT NULL
),
eta_authority_forecasts AS (
  SELECT a.imo, a.seq, a.pos, a.eta_authority, {_LANDED}
  FROM arrivals a JOIN responses r USING (seq) WHERE a.eta_authority IS NOT NULL
),
eta_ais_forecasts AS (
  SELECT a.imo, a.seq, a.pos, a.eta_utc + INTERVAL 8 HOUR AS eta_ais, {_LANDED}
  FROM ais a JOIN responses r USING (seq) WHERE a.eta_utc IS NOT NULL
),{_forecast('eta_authority')},{_forecast('eta_ais')}
SELECT tenant_id, imo, arrived, eta_authority, epoch(eta_authority - arrived) / 60 AS authority_error_min,
  eta_ais, epoch(eta_ais - arrived) / 60 AS ais_error_min
FROM arrived LEFT JOIN last_eta_authority USING (tenant_id, imo, arrived) LEFT JOIN last_eta_ais USING (tenant_id, imo, arrived)"""


def _event(table: str, event: str, time: str, location: str = "location_{}", status: str = "NULL") -> str:
    return (
        f"SELECT tenant_id, imo, '{event}' AS event, {time} AS event_time, {location.format('from')} AS location_from,"
        f" {location.format('to')} AS location_to, {status} AS status, seq FROM {table}"
    )


_EVENTS = [_event("due_arrivals", "due", "due_time")]
_EVENTS += [_event("movements", f"movement_{t}", f"{t}_time", status="status") for t in ("start", "end")]
_EVENTS += [_event("pilotage", f"pilotage_{t}", f"{t}_time", "loc_{}_code") for t in ("cst", "arrival", "onboard", "start", "end")]
PORT_CALL_TIMELINE_SQL = _with(CLASSIFIED_CTE, MOVEMENTS_CTE, PILOTAGE_CTE, DUE_CTE) + f"""
SELECT tenant_id, imo, event, event_time, location_from, location_to, (list(status ORDER BY seq))[-1] AS status,
  count(*) AS reports, max(seq) AS last_seq
FROM ({' UNION ALL '.join(_EVENTS)})
WHERE imo IS NOT NULL AND event_time IS NOT NULL
GROUP BY tenant_id, imo, event, event_time, location_from, location_to"""

ETA_CHANGES_SQL = _with(TRIAGE_CTE, ARRIVALS_CTE, AIS_CTE) + """,
said AS (
  SELECT 'authority' AS source, imo, seq, pos, eta_authority AS eta FROM arrivals
  UNION ALL
  SELECT 'ais', imo, seq, pos, eta_utc + INTERVAL 8 HOUR FROM ais
),
known AS (
  SELECT s.*, r.received_at FROM said s JOIN responses r USING (seq) WHERE imo IS NOT NULL AND eta IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, imo, seq ORDER BY pos DESC, eta DESC, received_at DESC) = 1
),
compared AS (SELECT *, lag(eta) OVER (PARTITION BY source, imo ORDER BY seq) AS previous_eta FROM known)
SELECT source, imo, seq, received_at, previous_eta, eta, epoch(eta - previous_eta) / 60 AS shift_min,
  previous_eta <= timezone('UTC', received_at) + INTERVAL 8 HOUR AS previous_passed
FROM compared WHERE previous_eta <> eta"""
PORT_STAYS_SQL = _with(CLASSIFIED_CTE, MOVEMENTS_CTE) + """,
done AS (SELECT * FROM movements WHERE status = 'COMPLETED' AND imo IS NOT NULL),
ins AS (
  SELECT tenant_id, imo, end_time AS arrived, location_from AS came_from, location_to AS location FROM done
  WHERE movement_type = 'ARRIVAL' AND end_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant_id, imo, end_time ORDER BY seq DESC) = 1
),
outs AS (
  SELECT tenant_id, imo, start_time AS departed, location_to AS went_to FROM done
  WHERE movement_type = 'DEPARTURE' AND start_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant_id, imo, start_time ORDER BY seq DESC) = 1
),
spans AS (SELECT *, lead(arrived) OVER (PARTITION BY tenant_id, imo ORDER BY arrived) AS next_arrived FROM ins)
SELECT s.* EXCLUDE (next_arrived), o.departed, o.went_to, epoch(o.departed - s.arrived) / 3600 AS hours
FROM spans s LEFT JOIN outs o
  ON o.tenant_id = s.tenant_id AND o.imo = s.imo AND o.departed > s.arrived AND (s.next_arrived IS NULL OR o.departed <= s.next_arrived)
QUALIFY row_number() OVER (PARTITION BY s.tenant_id, s.imo, s.arrived ORDER BY o.departed) = 1"""
