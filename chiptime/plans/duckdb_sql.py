"""The pipeline's queries restated as plain SQL in the DuckDB dialect.

Each constant or builder here computes the same result as the Spark query of
the same name, written the direct way (ranking windows, joins on the stated
keys) over views named after the input tables. The tests run them in DuckDB
and compare with the Spark results.
"""

from __future__ import annotations

from chiptime.settings import DEFAULT_EVENT, EventSettings

SCAN_TIME_REGEX = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
INTEGER_REGEX = r"\s*[+-]?[0-9]+\s*"


def parsed_scan_time(col: str) -> str:
    """SQL for the app scan time: UTC timestamp or null."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{SCAN_TIME_REGEX}') "
        f"THEN try_cast(replace(replace({col}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"
    )


def integer_or_null(expr: str) -> str:
    """SQL reading text as an integer the way the Spark side does, else null."""
    return f"CASE WHEN regexp_full_match({expr}, '{INTEGER_REGEX}') THEN try_cast({expr} AS BIGINT) END"


def place_key(col: str) -> str:
    """SQL for the place a stage name refers to."""
    return f"trim(regexp_extract({col}, '[^:]*$'), ' ')"


def local_iso(col: str, zone: str) -> str:
    """UTC timestamp shown in ``zone`` as yyyy-MM-ddTHH:mm:ss+HH:MM, seconds cut off."""
    local = f"timezone('{zone}', timezone('UTC', {col}))"
    off = f"date_diff('minute', {col}, {local})"
    sign = f"(CASE WHEN {off} < 0 THEN '-' ELSE '+' END)"
    hh = f"lpad(CAST(abs({off}) // 60 AS VARCHAR), 2, '0')"
    mm = f"lpad(CAST(abs({off}) % 60 AS VARCHAR), 2, '0')"
    offset = f"(CASE WHEN {off} = 0 THEN 'Z' ELSE {sign} || {hh} || ':' || {mm} END)"
    return f"CASE WHEN {col} IS NOT NULL THEN strftime({local}, '%Y-%m-%dT%H:%M:%S') || {offset} END"


def core_ctes(
    sheets: tuple[str, ...] = ("10k", "25k"),
    match: str = "route",
    strict: bool = False,
    event: EventSettings = DEFAULT_EVENT,
) -> str:
    """CTEs from the raw tables up to ``reconciled`` (silver scans, all routes).

    Defines route_names, checkpoint_dim, runner_dim, app_scans, sheet_clock,
    sheet_scans, all_scans, deduped and reconciled.
    """
    specs = [s for s in event.sheets if s.sheet in sheets]
    sheet_list = ", ".join(f"'{s.sheet}'" for s in specs) or "NULL"
    route_case = " ".join(f"WHEN '{s.sheet}' THEN '{s.route}'" for s in specs)
    prio_case = " ".join(f"WHEN '{s.sheet}' THEN {s.priority}" for s in specs)
    hours = f"coalesce({integer_or_null('parts[1]')}, 0)"
    minutes = integer_or_null("rpad(coalesce(parts[2], '00'), 2, '0')")
    strict_filter = f"AND {integer_or_null('parts[1]')} IS NOT NULL" if strict else ""
    cp_match = "cp.place_key = sc.place" + (" AND cp.checkpoint_route = sc.sheet_route" if match == "route" else "")
    route_case_sql = f"CASE sheet {route_case} END" if specs else "NULL"
    prio_case_sql = f"CASE sheet {prio_case} END" if specs else "NULL"
    return f"""
route_names AS (SELECT id AS route_id, name AS route_name FROM routes),
checkpoint_dim AS (
  SELECT s.id AS checkpoint_id, r.route_name AS checkpoint_route, s.sequenceOrder,
         s.name AS checkpoint_name, {place_key('s.name')} AS place_key
  FROM stages s LEFT JOIN route_names r ON s.route = r.route_id
  WHERE s.type = 'checkpoint'),
runner_dim AS (
  SELECT u.id AS runner_id, CAST(u.bibNumber AS VARCHAR) AS bibNumber, r.route_name AS route
  FROM runners u LEFT JOIN route_names r ON u.route = r.route_id),
app_scans AS (
  SELECT c.runner AS runner_id, d.bibNumber, c.checkpoint AS checkpoint_id, cp.sequenceOrder, cp.place_key,
         {parsed_scan_time('c.scannedAt')} AS scannedAt,
         coalesce(cp.checkpoint_route, d.route) AS corrected_route,
         coalesce(cp.checkpoint_route <> d.route, false) AS was_corrected,
         CASE WHEN cp.checkpoint_route <> d.route THEN 'CORRECTED:registered=' || d.route || ',scanned='
              || cp.checkpoint_route || ',checkpoint=' || cp.checkpoint_name END AS correction_note,
         {event.app_priority} AS source_priority
  FROM checkins c JOIN runner_dim d ON c.runner = d.runner_id
  LEFT JOIN checkpoint_dim cp ON c.checkpoint = cp.checkpoint_id),
sheet_parts AS (
  SELECT st.*, {route_case_sql} AS sheet_route, {prio_case_sql} AS priority,
         string_split(st.Time, '.') AS parts
  FROM sheet_times st WHERE st.sheet IN ({sheet_list})),
sheet_clock AS (
  SELECT sp.*, {hours} AS clock_hours, {minutes} AS clock_minutes
  FROM sheet_parts sp WHERE {minutes} IS NOT NULL {strict_filter}),
sheet_cands AS (
  SELECT c.*, tp.place,
         TIMESTAMP '{event.event_day} 00:00:00' + to_hours(c.clock_hours) + to_minutes(c.clock_minutes) AS local_time
  FROM sheet_clock c JOIN (SELECT DISTINCT ON (route, tag) route, tag, place FROM tag_places) tp
    ON tp.route = c.sheet_route AND tp.tag = c.Tag),
sheet_scans AS (
  SELECT d.runner_id, d.bibNumber, cp.checkpoint_id, cp.sequenceOrder, cp.place_key,
         timezone('UTC', timezone('{event.zone}', sc.local_time)) AS scannedAt,
         cp.checkpoint_route AS corrected_route, true AS was_corrected, 'Excel Import' AS correction_note,
         sc.priority AS source_priority,
         sc.workbook, sc.sheet, sc.rowNumber, sc.Time
  FROM sheet_cands sc JOIN runner_dim d ON sc.BIB = d.bibNumber
  JOIN checkpoint_dim cp ON {cp_match}),
all_scans AS (
  SELECT runner_id, bibNumber, checkpoint_id, sequenceOrder, place_key, scannedAt, corrected_route,
         was_corrected, correction_note, source_priority FROM app_scans
  UNION ALL
  SELECT runner_id, bibNumber, checkpoint_id, sequenceOrder, place_key, scannedAt, corrected_route,
         was_corrected, correction_note, source_priority FROM sheet_scans),
deduped AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY runner_id, checkpoint_id
                                 ORDER BY source_priority DESC, scannedAt ASC NULLS LAST) AS rk
    FROM all_scans) WHERE rk = 1),
reconciled AS (
  SELECT d.runner_id, d.bibNumber, k.checkpoint_id, k.sequenceOrder, k.place_key, k.scannedAt,
         coalesce(k.corrected_route, d.route) AS corrected_route, d.route
  FROM runner_dim d LEFT JOIN deduped k ON k.runner_id = d.runner_id AND k.bibNumber = d.bibNumber)
"""


def with_core(tail: str, **kw) -> str:
    """A full statement: the core CTEs, then ``tail`` (which may add CTEs after a comma)."""
    return "WITH " + core_ctes(**kw) + tail


def gold_cte(route: str = "ALL", event: EventSettings = DEFAULT_EVENT) -> str:
    """A ``gold`` CTE (to follow the core CTEs): documents of a run of ``route``."""
    where = "" if route.upper() == "ALL" else f"AND corrected_route = '{route.upper()}'"
    return f"""
, gold AS (
  SELECT bibNumber AS bib,
         list(struct_pack(checkpointId := checkpoint_id, checkpointAt := {local_iso('scannedAt', event.zone)})
              ORDER BY sequenceOrder ASC NULLS FIRST, scannedAt ASC, checkpoint_id ASC NULLS FIRST) AS checkpoints
  FROM reconciled WHERE scannedAt IS NOT NULL {where}
  GROUP BY bibNumber)
"""


def gold_timeline_sql(route: str = "ALL", event: EventSettings = DEFAULT_EVENT) -> str:
    """Gold documents of a run of ``route`` as (bib, checkpoints)."""
    sheets = tuple(s.sheet for s in event.sheets_for(route))
    return with_core(gold_cte(route, event) + "SELECT bib, checkpoints FROM gold", sheets=sheets)


CHECKPOINT_DIM_SQL = with_core("SELECT * FROM checkpoint_dim")
RUNNER_DIM_SQL = with_core("SELECT * FROM runner_dim")
NORMALIZE_APP_SCANS_SQL = with_core(
    "SELECT runner_id, bibNumber, checkpoint_id, sequenceOrder, place_key, scannedAt, corrected_route, "
    "was_corrected, correction_note, source_priority FROM app_scans"
)
SHEET_SCAN_COLUMNS = (
    "runner_id, bibNumber, checkpoint_id, sequenceOrder, place_key, scannedAt, corrected_route, "
    "was_corrected, correction_note, source_priority"
)
NORMALIZE_SHEET_SCANS_SQL = with_core(f"SELECT {SHEET_SCAN_COLUMNS} FROM sheet_scans")
STRICT_SHEET_SCANS_SQL = with_core(f"SELECT {SHEET_SCAN_COLUMNS} FROM sheet_scans", strict=True)
UNION_SCAN_SOURCES_SQL = with_core("SELECT * FROM all_scans")
DEDUP_SCANS_BY_PRIORITY_SQL = with_core("SELECT * FROM deduped")
RECONCILE_SCANS_SQL = with_core("SELECT * FROM reconciled")
RECONCILE_SCANS_PLACE_MATCH_SQL = with_core("SELECT * FROM reconciled", match="place")
CORRECTION_AUDIT_SQL = with_core(
    "SELECT bibNumber, checkpoint_id, correction_note, corrected_route FROM deduped WHERE was_corrected"
)
GOLD_TIMELINE_SQL = gold_timeline_sql("ALL")


def sheet_route_case(col: str = "sheet", event: EventSettings = DEFAULT_EVENT) -> str:
    """SQL naming the route of a sheet."""
    return "CASE " + " ".join(f"WHEN {col} = '{s.sheet}' THEN '{s.route}'" for s in event.sheets) + " END"


def clock_minutes(time_col: str) -> str:
    """SQL for the minutes of a dotted clock, null when unreadable."""
    return integer_or_null(f"rpad(coalesce(string_split({time_col}, '.')[2], '00'), 2, '0')")


def clock_hours(time_col: str) -> str:
    """SQL for the hours of a dotted clock, 0 when unreadable."""
    return f"coalesce({integer_or_null(f'string_split({time_col}, chr(46))[1]')}, 0)"


def trunc_seconds(start: str, end: str) -> str:
    """SQL for whole seconds between two timestamps, toward zero."""
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


SHEET_NAMES = ", ".join(f"'{s.sheet}'" for s in DEFAULT_EVENT.sheets)

CHECKPOINT_STAGES_SQL = "SELECT * FROM stages WHERE type = 'checkpoint'"
STAGE_PLACE_KEYS_SQL = f"SELECT id, name, {place_key('name')} AS place_key FROM stages"
SILVER_RUNNERS_10KM_SQL = with_core("SELECT * FROM runner_dim WHERE route = '10KM'")
SILVER_CHECKPOINTS_10KM_SQL = with_core("SELECT * FROM checkpoint_dim WHERE checkpoint_route = '10KM'")
ORPHAN_ROUTE_REFS_SQL = """
SELECT 'stages' AS source, id, route FROM stages s
WHERE route IS NULL OR NOT EXISTS (SELECT 1 FROM routes r WHERE r.id = s.route)
UNION ALL
SELECT 'runners', id, route FROM runners u
WHERE route IS NULL OR NOT EXISTS (SELECT 1 FROM routes r WHERE r.id = u.route)
"""
PARSE_SCAN_TIMES_SQL = f"SELECT id, scannedAt AS scannedAt_raw, {parsed_scan_time('scannedAt')} AS scannedAt FROM checkins"
JUNK_SCAN_TIMES_SQL = f"SELECT * FROM checkins WHERE ({parsed_scan_time('scannedAt')}) IS NULL"
SHEET_TAG_PLACES_SQL = f"""
SELECT st.workbook, st.sheet, st.rowNumber, st.Tag, tp.place
FROM sheet_times st
LEFT JOIN (SELECT DISTINCT ON (route, tag) route, tag, place FROM tag_places) tp
  ON tp.route = {sheet_route_case('st.sheet')} AND tp.tag = st.Tag
"""
SHEET_CLOCK_TIMES_SQL = f"""
WITH c AS (
  SELECT workbook, sheet, rowNumber, Time, {clock_hours('Time')} AS h, {clock_minutes('Time')} AS m FROM sheet_times)
SELECT workbook, sheet, rowNumber, Time,
       TIMESTAMP '{DEFAULT_EVENT.event_day} 00:00:00' + to_hours(h) + to_minutes(m) AS local_time,
       timezone('UTC', timezone('{DEFAULT_EVENT.zone}', TIMESTAMP '{DEFAULT_EVENT.event_day} 00:00:00' + to_hours(h) + to_minutes(m))) AS scannedAt
FROM c WHERE m IS NOT NULL
"""
UNREADABLE_CLOCK_SHEET_ROWS_SQL = f"SELECT * FROM sheet_times WHERE Time IS NOT NULL AND ({clock_minutes('Time')}) IS NULL"
CONFLICTING_SCAN_IDS_SQL = """
SELECT id, sum(n) AS rows, count(*) AS versions
FROM (SELECT id, runner, checkpoint, scannedAt, receivedAt, count(*) AS n FROM checkins GROUP BY ALL)
GROUP BY id HAVING count(*) > 1
"""
LATE_SCAN_REPORT_SQL = f"""
WITH t AS (SELECT checkpoint, id, epoch_us(receivedAt) - epoch_us({parsed_scan_time('scannedAt')}) AS d FROM checkins)
SELECT checkpoint, count(*) AS late_rows, count(DISTINCT id) AS late_ids, CAST(floor(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM t WHERE d > 3600000000 GROUP BY checkpoint
"""
UNKNOWN_RUNNER_SCANS_SQL = """
SELECT runner, count(*) AS scan_rows, count(DISTINCT id) AS scan_ids,
       min(receivedAt) AS first_received, max(receivedAt) AS last_received
FROM checkins c WHERE runner IS NULL OR NOT EXISTS (SELECT 1 FROM runners r WHERE r.id = c.runner)
GROUP BY runner
"""
DUPLICATE_SCAN_PAIRS_SQL = f"""
SELECT runner, checkpoint, count(DISTINCT id) AS scans,
       min({parsed_scan_time('scannedAt')}) AS first_scan, max({parsed_scan_time('scannedAt')}) AS last_scan
FROM checkins WHERE runner IS NOT NULL AND checkpoint IS NOT NULL
GROUP BY runner, checkpoint HAVING count(DISTINCT id) >= 2
"""
BIB_COLLISIONS_SQL = with_core("""
SELECT bibNumber, count(*) AS runners, list_sort(list(runner_id)) AS runner_ids
FROM runner_dim GROUP BY bibNumber HAVING bibNumber IS NULL OR count(*) >= 2
""")
UNKNOWN_BIB_SHEET_ROWS_SQL = with_core(f"""
SELECT st.* FROM sheet_times st WHERE st.sheet IN ({SHEET_NAMES})
  AND (st.BIB IS NULL OR NOT EXISTS (SELECT 1 FROM runner_dim d WHERE d.bibNumber = st.BIB))
""")
UNMAPPED_TAG_SHEET_ROWS_SQL = with_core(f"""
SELECT st.* FROM sheet_times st WHERE st.sheet IN ({SHEET_NAMES})
  AND NOT EXISTS (SELECT 1 FROM tag_places tp JOIN checkpoint_dim cp
                  ON cp.place_key = tp.place AND cp.checkpoint_route = tp.route
                  WHERE tp.route = {sheet_route_case('st.sheet')} AND tp.tag = st.Tag)
""")
SCANS_WITH_RUNNER_NAMES_SQL = "SELECT c.*, r.name FROM checkins c LEFT JOIN runners r ON c.runner = r.id"
SORTED_SILVER_SCANS_SQL = with_core("""
SELECT row_number() OVER (ORDER BY bibNumber ASC NULLS FIRST, sequenceOrder ASC NULLS FIRST,
                          checkpoint_id ASC NULLS FIRST, runner_id ASC NULLS FIRST, scannedAt ASC NULLS FIRST) AS position, *
FROM reconciled
""")
GOLD_TIMELINE_FLAT_SQL = with_core(gold_cte("ALL") + """
SELECT bib, CAST(i AS INTEGER) AS pos, checkpoints[i].checkpointId AS checkpointId, checkpoints[i].checkpointAt AS checkpointAt
FROM gold, range(1, len(checkpoints) + 1) t(i)
""")

_COURSE_PAIRS = """
, timed AS (
  SELECT *, lag(checkpoint_id) OVER w AS from_checkpoint, lag(sequenceOrder) OVER w AS from_seq,
         lag(scannedAt) OVER w AS from_at, row_number() OVER w AS n
  FROM reconciled WHERE scannedAt IS NOT NULL AND sequenceOrder IS NOT NULL
  WINDOW w AS (PARTITION BY runner_id ORDER BY sequenceOrder, scannedAt, checkpoint_id))
"""
SPLIT_TIMES_SQL = with_core(_COURSE_PAIRS + f"""
SELECT runner_id, bibNumber, from_checkpoint, checkpoint_id AS to_checkpoint,
       {trunc_seconds('from_at', 'scannedAt')} AS split_seconds
FROM timed WHERE n > 1
""")
OUT_OF_ORDER_TIMES_SQL = with_core(_COURSE_PAIRS + """
SELECT runner_id, bibNumber, from_checkpoint, checkpoint_id AS to_checkpoint, from_at, scannedAt AS to_at
FROM timed WHERE n > 1 AND sequenceOrder > from_seq AND scannedAt < from_at
""")
LAST_SEEN_POSITION_SQL = with_core("""
SELECT runner_id, bibNumber, checkpoint_id, sequenceOrder, scannedAt, corrected_route FROM (
  SELECT *, row_number() OVER (PARTITION BY runner_id
            ORDER BY sequenceOrder DESC NULLS LAST, scannedAt DESC, checkpoint_id DESC) AS rk
  FROM reconciled WHERE scannedAt IS NOT NULL) WHERE rk = 1
""")
MISSING_CHECKPOINTS_PER_RUNNER_SQL = with_core("""
SELECT d.runner_id, d.bibNumber, cp.checkpoint_id, cp.sequenceOrder
FROM runner_dim d JOIN checkpoint_dim cp ON cp.checkpoint_route = d.route
WHERE d.route IS NOT NULL
  AND EXISTS (SELECT 1 FROM reconciled s WHERE s.runner_id = d.runner_id AND s.scannedAt IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM reconciled s WHERE s.runner_id = d.runner_id
                  AND s.checkpoint_id = cp.checkpoint_id AND s.scannedAt IS NOT NULL)
""")
CHECKPOINT_PASSAGE_COUNTS_SQL = with_core("""
SELECT corrected_route, checkpoint_id, count(DISTINCT runner_id) AS runners,
       min(scannedAt) AS first_at, max(scannedAt) AS last_at
FROM reconciled WHERE checkpoint_id IS NOT NULL AND scannedAt IS NOT NULL
GROUP BY corrected_route, checkpoint_id
""")
_FLAGS = """
, flags AS (
  SELECT d.*, EXISTS (SELECT 1 FROM app_scans a WHERE a.runner_id = d.runner_id) AS in_app,
         EXISTS (SELECT 1 FROM sheet_scans s WHERE s.runner_id = d.runner_id) AS in_sheet
  FROM runner_dim d)
"""
SOURCE_OVERLAP_BY_ROUTE_SQL = with_core(_FLAGS + """
SELECT route, count(*) AS runners,
       count(*) FILTER (WHERE in_app AND NOT in_sheet) AS app_only,
       count(*) FILTER (WHERE in_sheet AND NOT in_app) AS sheet_only,
       count(*) FILTER (WHERE in_app AND in_sheet) AS both,
       count(*) FILTER (WHERE NOT in_app AND NOT in_sheet) AS neither
FROM flags GROUP BY route
""")
RUNNERS_WITHOUT_SCANS_SQL = with_core(_FLAGS + """
SELECT runner_id, bibNumber, route FROM flags WHERE NOT in_app AND NOT in_sheet
""")
SHEET_VS_APP_TIME_GAP_SQL = with_core(f"""
, a AS (SELECT runner_id, checkpoint_id, min(scannedAt) AS app_at FROM app_scans
        WHERE scannedAt IS NOT NULL GROUP BY ALL),
  s AS (SELECT runner_id, checkpoint_id, min(scannedAt) AS sheet_at FROM sheet_scans
        WHERE scannedAt IS NOT NULL GROUP BY ALL)
SELECT a.runner_id, a.checkpoint_id, app_at, sheet_at, {trunc_seconds('app_at', 'sheet_at')} AS gap_seconds
FROM a JOIN s ON a.runner_id = s.runner_id AND a.checkpoint_id = s.checkpoint_id
""")
WRONG_ROUTE_BY_CHECKPOINT_SQL = with_core("""
SELECT d.route AS registered_route, k.corrected_route AS scanned_route, k.checkpoint_id, count(*) AS scans
FROM deduped k JOIN runner_dim d ON d.runner_id = k.runner_id
WHERE k.source_priority = 0 AND k.was_corrected
GROUP BY ALL
""")
ZERO_HOUR_SHEET_SCANS_SQL = with_core(f"""
SELECT s.runner_id, s.checkpoint_id, s.scannedAt, s.workbook, s.sheet, s.rowNumber, s.Time,
       coalesce(k.source_priority = s.source_priority AND k.scannedAt IS NOT DISTINCT FROM s.scannedAt, false) AS won
FROM sheet_scans s
LEFT JOIN deduped k ON k.runner_id = s.runner_id AND k.checkpoint_id IS NOT DISTINCT FROM s.checkpoint_id
WHERE ({integer_or_null("string_split(s.Time, '.')[1]")}) IS NULL
""")
RUNNERS_OVER_25_SQL = "SELECT id, name, city, 2025 - birthYear AS age FROM runners WHERE 2025 - birthYear > 25"
RUNNER_AGE_GROUPS_SQL = """
SELECT id, 2025 - birthYear AS age, 2025 - birthYear >= 18 AS is_adult,
       CASE WHEN 2025 - birthYear < 30 THEN 'young' WHEN 2025 - birthYear < 50 THEN 'middle' ELSE 'senior' END AS age_group
FROM runners
"""
CITY_AGE_STATS_SQL = """
SELECT city, count(*) AS total, avg(2025 - birthYear) AS avg_age, max(2025 - birthYear) AS max_age
FROM runners GROUP BY city
"""
ADULTS_PER_CITY_SQL = "SELECT city, count(*) AS count FROM runners WHERE 2025 - birthYear > 18 GROUP BY city"
CLEAN_CITY_SUMMARY_SQL = """
SELECT lower(trim(city, ' ')) AS city, count(*) AS user_count, round(avg(2025 - birthYear), 1) AS avg_age
FROM runners WHERE 2025 - birthYear > 0 AND 2025 - birthYear < 120
GROUP BY lower(trim(city, ' '))
"""
CHECKPOINT_SOURCE_MIX_SQL = with_core("""
SELECT corrected_route, checkpoint_id,
       CASE source_priority WHEN 0 THEN 'app' WHEN 1 THEN 'sheet 10k' WHEN 2 THEN 'sheet 25k' END AS source,
       count(*) AS scans,
       round(count(*) / sum(count(*)) OVER (PARTITION BY corrected_route, checkpoint_id), 4) AS share
FROM deduped GROUP BY corrected_route, checkpoint_id, source_priority
""")
ELAPSED_RACE_TIME_SQL = with_core(f"""
, marks AS (
  SELECT a.runner_id,
         min(a.scannedAt) FILTER (WHERE s.type = 'start') AS start_at,
         min(a.scannedAt) FILTER (WHERE s.type = 'finish') AS finish_at
  FROM app_scans a JOIN stages s ON s.id = a.checkpoint_id
  WHERE a.scannedAt IS NOT NULL AND s.type IN ('start', 'finish')
  GROUP BY a.runner_id)
SELECT m.runner_id, d.bibNumber, d.route, start_at, finish_at, {trunc_seconds('start_at', 'finish_at')} AS elapsed_seconds
FROM marks m JOIN runner_dim d ON d.runner_id = m.runner_id
WHERE start_at IS NOT NULL AND finish_at IS NOT NULL AND d.bibNumber IS DISTINCT FROM '9999999'
""")
STATION_CLOCK_DRIFT_COUNTS_SQL = with_core(f"""
, a AS (SELECT runner_id, checkpoint_id, min(scannedAt) AS app_at FROM app_scans WHERE scannedAt IS NOT NULL GROUP BY ALL),
  s AS (SELECT runner_id, checkpoint_id, CASE source_priority WHEN 1 THEN '10k' WHEN 2 THEN '25k' END AS sheet,
               min(scannedAt) AS sheet_at FROM sheet_scans WHERE scannedAt IS NOT NULL GROUP BY ALL)
SELECT sheet, s.checkpoint_id, count(*) AS runners, avg({trunc_seconds('app_at', 'sheet_at')}) AS mean_gap_seconds
FROM s JOIN a ON a.runner_id = s.runner_id AND a.checkpoint_id = s.checkpoint_id
GROUP BY sheet, s.checkpoint_id
""")

RUNNERS_ON_COURSE_SQL = with_core(_COURSE_PAIRS + """
SELECT t.instant, from_checkpoint, checkpoint_id AS to_checkpoint, count(DISTINCT runner_id) AS runners
FROM timed, (SELECT unnest(generate_series(TIMESTAMP '2025-12-05 17:00', TIMESTAMP '2025-12-06 16:50', INTERVAL 10 MINUTE)) AS instant) t
WHERE n > 1 AND from_at <= t.instant AND t.instant < scannedAt
GROUP BY ALL
""")
SCANNER_TEST_TAG_ACTIVITY_SQL = f"""
SELECT c.checkpoint, s.name AS stage_name, date_trunc('hour', {parsed_scan_time('scannedAt')}) AS hour_start, count(*) AS scans
FROM (SELECT DISTINCT * FROM checkins WHERE runner IN (SELECT id FROM runners WHERE bibNumber = 9999999)) c
LEFT JOIN stages s ON s.id = c.checkpoint
GROUP BY ALL
"""


def _stage_times(received: str = "true") -> str:
    """CTEs: earliest readable scan per runner and stage of the scans that meet a condition, and the roster."""
    return f"""
times AS (
  SELECT c.runner AS runner_id, s.id AS stage, r.name AS route, s.type, min({parsed_scan_time('c.scannedAt')}) AS seen_at
  FROM checkins c JOIN stages s ON s.id = c.checkpoint LEFT JOIN routes r ON r.id = s.route
  WHERE {received} AND {parsed_scan_time('c.scannedAt')} IS NOT NULL
  GROUP BY ALL),
people AS (SELECT id AS runner_id, CAST(bibNumber AS VARCHAR) AS bibNumber, name FROM runners WHERE bibNumber IS DISTINCT FROM 9999999)
"""

PUBLISH_RACE_RESULTS_SQL = f"""
WITH {_stage_times()},
runs AS (
  SELECT route, runner_id, min(seen_at) FILTER (type = 'start') AS start_at, min(seen_at) FILTER (type = 'finish') AS finish_at
  FROM times WHERE route IS NOT NULL GROUP BY ALL)
SELECT route, rank() OVER (PARTITION BY route ORDER BY finish_at) AS place, runner_id, bibNumber, name, finish_at,
       CASE WHEN start_at < finish_at THEN date_diff('millisecond', start_at, finish_at) END AS chip_ms
FROM runs JOIN people USING (runner_id) WHERE finish_at IS NOT NULL
"""

OVERDUE_RUNNERS_SQL = f"""
WITH {_stage_times("receivedAt < TIMESTAMPTZ '2025-12-06 01:00:00+00'")},
passages AS (
  SELECT *, lead(seen_at) OVER w AS next_at, bool_or(coalesce(type = 'finish', false)) OVER (PARTITION BY runner_id) AS done
  FROM times JOIN people USING (runner_id) WINDOW w AS (PARTITION BY runner_id ORDER BY seen_at, stage)),
onward AS (SELECT stage, next_at - seen_at AS took FROM passages WHERE next_at IS NOT NULL)
SELECT runner_id, bibNumber, name, stage AS checkpoint_id, seen_at AS last_seen_at
FROM passages p WHERE next_at IS NULL AND NOT done
  AND (SELECT 100 * count(*) FILTER (took < TIMESTAMP '2025-12-06 01:00:00' - p.seen_at) >= 99 * count(*) AND count(*) > 0
       FROM onward o WHERE o.stage = p.stage)
"""

SCANNER_OUTAGES_SQL = f"""
WITH {_stage_times()},
course AS (SELECT s.id AS stage, r.name AS route, s.type, s.sequenceOrder AS seq FROM stages s JOIN routes r ON r.id = s.route WHERE s.sequenceOrder IS NOT NULL),
scans AS (SELECT DISTINCT c.checkpoint AS stage, {parsed_scan_time('c.scannedAt')} AS seen_at FROM checkins c WHERE seen_at IS NOT NULL),
gaps AS (SELECT stage, seen_at AS started_at, lead(seen_at) OVER (PARTITION BY stage ORDER BY seen_at) AS ended_at FROM scans),
outages AS (
  SELECT g.*, c.route, c.type, c.seq FROM gaps g JOIN course c USING (stage)
  WHERE ended_at - started_at >= INTERVAL 10 MINUTE
    AND (SELECT count(*) FROM scans s WHERE s.stage = g.stage AND s.seen_at BETWEEN g.started_at - INTERVAL 10 MINUTE AND g.started_at) >= 10),
seen AS (
  SELECT o.stage, started_at, ended_at, o.type, t.runner_id,
         max(t.seen_at) FILTER (c.seq < o.seq) AS seen_before, min(t.seen_at) FILTER (c.seq > o.seq) AS seen_after
  FROM outages o JOIN times t ON t.route = o.route LEFT JOIN course c ON c.stage = t.stage
  GROUP BY ALL HAVING NOT bool_or(t.stage = o.stage))
SELECT stage AS checkpoint_id, started_at, ended_at, runner_id, bibNumber, seen_before, seen_after
FROM seen JOIN people USING (runner_id)
WHERE seen_before < ended_at AND (seen_after > started_at OR (type = 'finish' AND seen_after IS NULL))
"""

_REPAIRED_SHEETS = """(SELECT * REPLACE (
  regexp_replace(trim(BIB, ' '), '^([0-9]+)[.]0$', '\\1') AS BIB,
  translate(trim(Tag, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS Tag,
  regexp_replace(trim(Time, ' '), '^([0-9]{1,2}):([0-9]{2})$', '\\1.\\2') AS Time) FROM sheet_times)"""
_PASSAGES = with_core("SELECT runner_id, bibNumber, checkpoint_id, scannedAt FROM reconciled WHERE checkpoint_id IS NOT NULL")

RECOVER_MISTYPED_SHEET_TIMES_SQL = f"""
SELECT runner_id, coalesce(a.bibNumber, b.bibNumber) AS bibNumber, checkpoint_id, a.scannedAt AS old_at, b.scannedAt AS new_at
FROM ({_PASSAGES}) a FULL JOIN ({_PASSAGES.replace("FROM sheet_times st", f"FROM {_REPAIRED_SHEETS} st")}) b USING (runner_id, checkpoint_id)
WHERE a.runner_id IS NULL OR b.runner_id IS NULL OR a.scannedAt IS DISTINCT FROM b.scannedAt
"""


def documents_by_route(where: str = "true", match: str = "route", event: EventSettings = DEFAULT_EVENT) -> str:
    """Gold documents of every known route, from the scans of ``checkins`` that meet ``where``."""
    text = with_core(f"""
SELECT corrected_route AS route, bibNumber AS bib,
       list(struct_pack(checkpointId := checkpoint_id, checkpointAt := {local_iso('scannedAt', event.zone)})
            ORDER BY sequenceOrder ASC NULLS FIRST, scannedAt ASC, checkpoint_id ASC NULLS FIRST) AS checkpoints
FROM reconciled WHERE scannedAt IS NOT NULL AND corrected_route IN (SELECT name FROM routes)
GROUP BY ALL""", sheets=tuple(s.sheet for s in event.sheets), match=match, event=event)
    return text.replace("FROM checkins c", f"FROM (SELECT * FROM checkins WHERE {where}) c")


TRACE_SCANS_TO_GOLD_SQL = with_core(f"""
, sheet_won AS (
  SELECT s.workbook, s.sheet, s.rowNumber, bool_or(s.source_priority = k.source_priority AND s.scannedAt IS NOT DISTINCT FROM k.scannedAt) AS won
  FROM sheet_scans s JOIN deduped k ON k.runner_id = s.runner_id AND k.checkpoint_id = s.checkpoint_id GROUP BY ALL)
SELECT 'app' AS source, c.id AS record, d.bibNumber AS bib, c.checkpoint AS place, c.scannedAt AS written_time,
       CASE WHEN d.runner_id IS NULL THEN 'unknown runner' WHEN d.bibNumber IS NULL THEN 'no bib'
            WHEN {parsed_scan_time('c.scannedAt')} IS NULL THEN 'unreadable time'
            WHEN coalesce(cp.checkpoint_route, d.route) IS NULL THEN 'no route'
            WHEN k.source_priority = 0 AND k.scannedAt = {parsed_scan_time('c.scannedAt')} THEN 'published' ELSE 'outranked' END AS fate
FROM checkins c LEFT JOIN runner_dim d ON d.runner_id = c.runner LEFT JOIN checkpoint_dim cp ON cp.checkpoint_id = c.checkpoint
LEFT JOIN deduped k ON k.runner_id = c.runner AND k.checkpoint_id IS NOT DISTINCT FROM c.checkpoint
UNION ALL
SELECT t.sheet, concat_ws('/', t.workbook, t.sheet, t.rowNumber), t.BIB, t.Tag, t.Time,
       CASE WHEN t.BIB IS NULL OR t.BIB NOT IN (SELECT bibNumber FROM runner_dim WHERE bibNumber IS NOT NULL) THEN 'unknown runner'
            WHEN NOT EXISTS (FROM tag_places tp JOIN checkpoint_dim cp ON cp.place_key = tp.place AND cp.checkpoint_route = tp.route
                             WHERE tp.tag = t.Tag AND tp.route = CASE t.sheet WHEN '10k' THEN '10KM' WHEN '25k' THEN '25KM' END) THEN 'unknown place'
            WHEN {integer_or_null("rpad(coalesce(string_split(t.Time, '.')[2], '00'), 2, '0')")} IS NULL THEN 'unreadable time'
            WHEN w.won THEN 'published' ELSE 'outranked' END
FROM sheet_times t LEFT JOIN sheet_won w ON w.workbook = t.workbook AND w.sheet = t.sheet AND w.rowNumber = t.rowNumber
""")
