"""Reference SQL (DuckDB) for the jobs in :mod:`rowtide.jobs`.

Each constant states, in plain SQL over the raw tables registered as views
under their own names, what one job returns. The statements are written
independently of the Spark code (JSON functions instead of ``from_json``,
window functions instead of aggregates and bucketed sessions), so tests can
compare the two and an encoding bug cannot hide behind a matching decoding
bug. Timestamps are UTC.
"""

from __future__ import annotations


def _txt(j: str, name: str) -> str:
    return f"json_extract_string({j}, '$.\"{name}\"')"


def _bool(x: str) -> str:
    d = f"TRY_CAST({x} AS DOUBLE)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {d} IS NOT NULL THEN ({d} >= 1 AND {d} < 2) "
            f"ELSE lower({x}) = 'true' END)")


def _long(x: str) -> str:
    return f"TRY_CAST({x} AS BIGINT)"


def _date(x: str) -> str:
    return f"(DATE '1970-01-01' + TRY_CAST({x} AS INTEGER))"


def _ts(x: str) -> str:
    return f"make_timestamp(TRY_CAST({x} AS BIGINT) * 1000)"


_KINDS = {"long": _long, "bool": _bool, "date": _date, "ts": _ts,
          "double": lambda x: f"TRY_CAST({x} AS DOUBLE)", "string": lambda x: x}


def _typed(j: str, cols: list[tuple]) -> str:
    out = []
    for col in cols:
        name, kind = col[0], col[1]
        src = col[2] if len(col) > 2 else name
        out.append(f"{_KINDS[kind](_txt(j, src))} AS {name}")
    return ", ".join(out)


# Decoded events: one per distinct (topic, partition, offset) whose value is a
# JSON object with a known operation.
EVENTS_CTE = r"""
WITH rec AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS record_ts,
         any_value(key) AS key, any_value(value) AS value
  FROM change_records GROUP BY topic, "partition", "offset"
),
txt AS (
  SELECT topic, "partition", "offset", record_ts, key, value,
         try(decode(key)) AS k, try(decode(value)) AS v
  FROM rec WHERE value IS NOT NULL
),
parsed AS (
  SELECT *, CASE WHEN v IS NULL THEN false WHEN NOT json_valid(v) THEN false
                 ELSE json_type(v) = 'OBJECT' END AS ok FROM txt
),
ev AS (
  SELECT topic, "partition", "offset" AS seq, record_ts,
         split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS db,
         regexp_extract(topic, '^[^.]*\.[^.]*\.(.*)$', 1) AS "table",
         (json_extract_string(k, '$.*'))[1] AS key,
         CASE json_extract_string(v, '$.op') WHEN 'c' THEN 'INSERT' WHEN 'i' THEN 'INSERT'
              WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'READ' END AS op,
         TRY_CAST(json_extract_string(v, '$.ts_ms') AS BIGINT) AS ts_ms,
         TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
         json_extract_string(v, '$.source.snapshot') AS snapshot,
         CASE WHEN json_type(v, '$.before') = 'OBJECT' THEN json_extract(v, '$.before') END AS before_j,
         CASE WHEN json_type(v, '$.after') = 'OBJECT' THEN json_extract(v, '$.after') END AS after_j
  FROM parsed WHERE ok
),
events AS (
  SELECT *, CASE WHEN op = 'DELETE' THEN before_j ELSE after_j END AS values_j
  FROM ev WHERE op IS NOT NULL
)"""


def _latest_cte(name: str, table: str, where: str = "") -> str:
    return f""",
{name}_latest AS (
  SELECT *, row_number() OVER (PARTITION BY server, db, "table", key
                               ORDER BY seq DESC, "partition" DESC) AS rn
  FROM events WHERE server = 'emr_east' AND db = 'clinic' AND "table" = '{table}' {where}
)"""


PERSON_COLS = [("person_id", "long"), ("uuid", "string"), ("gender", "string"),
               ("birthdate", "date"), ("birthdate_estimated", "bool"), ("dead", "bool"),
               ("death_date", "ts"), ("death_date_estimated", "bool", "deathdate_estimated"),
               ("cause_of_death", "long"), ("cause_of_death_non_coded", "string"),
               ("creator", "long"), ("date_created", "ts"), ("date_changed", "ts"),
               ("voided", "bool"), ("date_voided", "ts"), ("void_reason", "string")]
NAME_COLS = [("person_name_id", "long"), ("person_id", "long"), ("given_name", "string"),
             ("middle_name", "string"), ("family_name", "string"), ("preferred", "bool"),
             ("date_created", "ts"), ("date_changed", "ts"), ("voided", "bool")]
ENCOUNTER_COLS = [("encounter_id", "long"), ("encounter_type", "long"), ("patient_id", "long"),
                  ("location_id", "long"), ("form_id", "long"), ("encounter_datetime", "ts"),
                  ("date_created", "ts"), ("date_changed", "ts"), ("voided", "bool"),
                  ("date_voided", "ts"), ("visit_id", "long"), ("uuid", "string")]
OBS_COLS = [("obs_id", "long"), ("person_id", "long"), ("encounter_id", "long"),
            ("concept_id", "long"), ("obs_datetime", "ts"), ("value_coded", "long"),
            ("value_numeric", "double"), ("value_text", "string"), ("value_datetime", "ts"),
            ("date_created", "ts"), ("voided", "bool"), ("previous_version", "long")]
PATIENT_COLS = [("patient_id", "long"), ("date_created", "ts"), ("date_changed", "ts"),
                ("voided", "bool"), ("allergy_status", "string")]
IDENTIFIER_COLS = [("patient_identifier_id", "long"), ("patient_id", "long"),
                   ("identifier", "string"), ("identifier_type", "long"), ("preferred", "bool"),
                   ("date_created", "ts"), ("voided", "bool")]
TYPE_COLS = [("patient_identifier_type_id", "long"), ("name", "string")]
ADDRESS_COLS = [("person_address_id", "long"), ("person_id", "long"),
                ("state_province", "string"), ("city_village", "string"), ("address1", "string"),
                ("address2", "string"), ("address3", "string"), ("preferred", "bool"),
                ("date_created", "ts"), ("voided", "bool")]


def _current_cte(name: str, table: str, cols: list[tuple], where: str = "") -> str:
    return _latest_cte(name, table, where) + f""",
{name} AS (
  SELECT {_typed('after_j', cols)} FROM {name}_latest WHERE rn = 1 AND op <> 'DELETE'
)"""


def _current_sql(table: str, cols: list[tuple]) -> str:
    return EVENTS_CTE + _current_cte("cur", table, cols) + "\nSELECT * FROM cur"


CURRENT_PERSON_SQL = _current_sql("person", PERSON_COLS)
CURRENT_PERSON_NAME_SQL = _current_sql("person_name", NAME_COLS)
CURRENT_ENCOUNTER_SQL = _current_sql("encounter", ENCOUNTER_COLS)
CURRENT_OBS_SQL = _current_sql("obs", OBS_COLS)

ACTIVE_PATIENTS_SQL = (EVENTS_CTE + _current_cte("pat", "patient", PATIENT_COLS)
                       + "\nSELECT patient_id, date_created, date_changed, allergy_status "
                         "FROM pat WHERE voided = false")

LIVE_GENDER_COUNT_SQL = (EVENTS_CTE + _current_cte("per", "person", PERSON_COLS)
                         + "\nSELECT gender, count(*) AS persons FROM per GROUP BY gender")


def _preferred_cte(name: str, src: str, part: str, id_col: str, ties: tuple = ()) -> str:
    tie_order = "".join(f", {c} DESC NULLS LAST" for c in ties)
    return f""",
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {part}
              ORDER BY coalesce(preferred, false) DESC, date_created DESC NULLS LAST, {id_col} ASC
                       {tie_order}) AS prn
    FROM {src} WHERE voided = false) WHERE prn = 1
)"""


_TYPED_IDS_CTE = f""",
typed_ids AS (
  SELECT i.patient_identifier_id, i.patient_id, i.identifier, t.name AS type_name, i.preferred,
         i.voided, i.date_created
  FROM ids i JOIN types t ON i.identifier_type = t.patient_identifier_type_id
)"""

PREFERRED_NAME_SQL = (EVENTS_CTE + _current_cte("names", "person_name", NAME_COLS)
                      + _preferred_cte("best", "names", "person_id", "person_name_id",
                                       ("given_name", "family_name"))
                      + "\nSELECT person_id, person_name_id, given_name, family_name FROM best")

PREFERRED_ADDRESS_SQL = (EVENTS_CTE + _current_cte("addr", "person_address", ADDRESS_COLS)
                         + _preferred_cte("best", "addr", "person_id", "person_address_id",
                                         ("state_province", "city_village", "address3", "address1",
                                          "address2"))
                         + "\nSELECT person_id, person_address_id, state_province AS department, "
                           "city_village AS commune, address3 AS section_communal, "
                           "address1 AS locality, address2 AS street_landmark FROM best")

TYPED_IDENTIFIERS_SQL = (EVENTS_CTE + _current_cte("ids", "patient_identifier", IDENTIFIER_COLS)
                         + _current_cte("types", "patient_identifier_type", TYPE_COLS)
                         + _TYPED_IDS_CTE
                         + "\nSELECT patient_identifier_id, patient_id, identifier, type_name, "
                           "preferred, voided FROM typed_ids")

PREFERRED_IDENTIFIER_SQL = (EVENTS_CTE + _current_cte("ids", "patient_identifier", IDENTIFIER_COLS)
                            + _current_cte("types", "patient_identifier_type", TYPE_COLS)
                            + _TYPED_IDS_CTE
                            + _preferred_cte("best", "typed_ids", "patient_id, type_name",
                                             "patient_identifier_id", ("identifier",))
                            + "\nSELECT patient_id, type_name, patient_identifier_id, identifier "
                              "FROM best")

PATIENT_PERSON_SQL = (EVENTS_CTE + _current_cte("per", "person", PERSON_COLS)
                      + _current_cte("pat", "patient", PATIENT_COLS)
                      + "\nSELECT pat.patient_id, per.uuid, per.gender, per.birthdate FROM pat "
                        "JOIN per ON per.person_id = pat.patient_id "
                        "WHERE pat.voided = false AND per.voided = false")


def _flat_sql(where: str = "") -> str:
    return (EVENTS_CTE
            + _current_cte("per", "person", PERSON_COLS, where)
            + _current_cte("pat", "patient", PATIENT_COLS, where)
            + _current_cte("names", "person_name", NAME_COLS, where)
            + _current_cte("ids", "patient_identifier", IDENTIFIER_COLS, where)
            + _current_cte("types", "patient_identifier_type", TYPE_COLS, where)
            + _preferred_cte("pn", "names", "person_id", "person_name_id", ("given_name", "family_name"))
            + f""",
emr AS (
  SELECT i.* FROM ids i JOIN types t ON i.identifier_type = t.patient_identifier_type_id
  WHERE t.name = 'EMR ID'
)""" + _preferred_cte("pi", "emr", "patient_id", "patient_identifier_id", ("identifier",)) + """
SELECT pat.patient_id, per.uuid, per.gender, per.birthdate, per.birthdate_estimated, per.dead,
       per.cause_of_death, per.cause_of_death_non_coded, per.death_date, per.death_date_estimated,
       per.creator, per.date_created, pi.identifier AS emr_id, pn.given_name, pn.family_name
FROM pat JOIN per ON per.person_id = pat.patient_id
LEFT JOIN pn ON pn.person_id = pat.patient_id
LEFT JOIN pi ON pi.patient_id = pat.patient_id
WHERE pat.voided = false AND per.voided = false""")


PATIENT_FLAT_TABLE_SQL = _flat_sql()
PATIENT_FLAT_AS_OF_SQL = _flat_sql("AND record_ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'")
LIVE_PATIENT_COUNT_SQL = "SELECT count(*) AS patients FROM (" + PATIENT_FLAT_TABLE_SQL + ")"

SCAN_TOPICS_SQL = r"""
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
       any_value(key) AS key, any_value(value) AS value
FROM change_records
WHERE regexp_full_match(topic, 'emr_east\.clinic\.(person|patient|person_name|patient_identifier|patient_identifier_type)')
  AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY topic, "partition", "offset"
"""

DECODE_REJECTS_SQL = EVENTS_CTE + """,
chk AS (
  SELECT topic, "partition", "offset", value, ok,
         CASE WHEN ok THEN json_extract_string(v, '$.op') END AS op_code
  FROM parsed
)
SELECT topic, "partition", "offset",
       CASE WHEN NOT ok THEN 'malformed' ELSE 'unknown_op' END AS reason, value
FROM chk
WHERE NOT ok OR op_code IS NULL OR op_code NOT IN ('c', 'i', 'u', 'd', 'r')
"""

COMPACT_CHANGE_LOG_SQL = """
WITH rec AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
         any_value(key) AS key, any_value(value) AS value
  FROM change_records WHERE key IS NOT NULL GROUP BY topic, "partition", "offset"
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM rec
)
SELECT topic, "partition", "offset", "timestamp", key, value FROM ranked
WHERE rn = 1 AND value IS NOT NULL
"""

TABLE_OPERATION_COUNTS_SQL = EVENTS_CTE + """
SELECT "table" || ' - ' || op AS label, count(*) AS events FROM events GROUP BY "table", op
"""

LATEST_EVENT_SQL = EVENTS_CTE + """
SELECT server, db, "table", key, op, ts_ms, seq, "partition" FROM (
  SELECT *, row_number() OVER (PARTITION BY server, db, "table", key
                               ORDER BY ts_ms DESC NULLS LAST, seq DESC, "partition" DESC) AS rn
  FROM events)
WHERE rn = 1
"""

ROW_VERSION_HISTORY_SQL = EVENTS_CTE + """
SELECT topic, "partition", seq, server, db, "table", key, op,
       CAST(row_number() OVER w AS INTEGER) AS version, ts_ms AS valid_from,
       lead(ts_ms) OVER w AS valid_to,
       (lead(seq) OVER w IS NULL AND op <> 'DELETE') AS is_current
FROM events WINDOW w AS (PARTITION BY server, db, "table", key ORDER BY seq, "partition")
"""

OUT_OF_ORDER_EVENTS_SQL = EVENTS_CTE + """
SELECT * FROM (
  SELECT topic, "partition", seq, "table", key, ts_ms,
         max(ts_ms) OVER (PARTITION BY server, db, "table", key ORDER BY seq, "partition"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts_ms
  FROM events)
WHERE ts_ms < prior_max_ts_ms
"""

CLASSIFY_EVENTS_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq, op,
       (snapshot IS DISTINCT FROM 'false') AS is_snapshot,
       (after_j IS NULL OR json_keys(after_j) = [] OR coalesce({_bool(_txt('after_j', 'voided'))}, false))
         AS is_deleted
FROM events
"""

CAPTURE_ALLOWLIST_SQL = EVENTS_CTE + """
SELECT topic, "partition", seq, "table", op FROM events
WHERE db = 'clinic' AND "table" IN ('person', 'patient', 'person_name', 'person_address',
  'person_attribute', 'patient_identifier', 'patient_identifier_type', 'relationship', 'encounter',
  'obs', 'visit', 'visit_attribute', 'orders', 'drug_order', 'patient_program', 'patient_state', 'allergy')
"""

PERSON_EVENTS_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq, "table", op FROM events
WHERE db = 'clinic' AND ("table" IN ('person', 'person_name', 'person_address', 'person_attribute')
   OR ("table" = 'obs' AND {_txt('values_j', 'encounter_id')} IS NULL))
"""

ENCOUNTER_EVENTS_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq, "table", op FROM events
WHERE db = 'clinic' AND ("table" = 'encounter'
   OR ("table" = 'obs' AND {_txt('values_j', 'encounter_id')} IS NOT NULL))
"""

PATIENT_EVENTS_SQL = EVENTS_CTE + """
SELECT topic, "partition", seq, "table", op FROM events
WHERE db = 'clinic' AND "table" IN ('patient', 'patient_identifier')
"""

PROGRAM_EVENTS_SQL = EVENTS_CTE + """
SELECT topic, "partition", seq, "table", op FROM events
WHERE db = 'clinic' AND "table" IN ('patient_program', 'patient_state', 'patient_program_attribute')
"""

DROP_VOIDED_SNAPSHOT_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq, op, "table" FROM events
WHERE NOT (op = 'READ' AND coalesce({_bool(_txt('after_j', 'voided'))}, false))
"""

ALIAS_PERSON_PATIENT_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq,
       coalesce({_long(_txt('values_j', 'person_id'))}, {_long(_txt('values_j', 'patient_id'))}) AS person_id,
       coalesce({_long(_txt('values_j', 'patient_id'))}, {_long(_txt('values_j', 'person_id'))}) AS patient_id
FROM events
"""

_OWNER = (f"coalesce({_long(_txt('values_j', 'person_id'))}, "
          f"{_long(_txt('values_j', 'patient_id'))})")

LAST_CHANGED_FROM_EVENTS_SQL = EVENTS_CTE + f"""
SELECT owner, make_timestamp(max(t) * 1000) AS date_changed FROM (
  SELECT {_OWNER} AS owner,
         CASE WHEN op = 'READ' THEN greatest({_long(_txt('values_j', 'date_created'))},
                                             {_long(_txt('values_j', 'date_changed'))},
                                             {_long(_txt('values_j', 'date_voided'))})
              ELSE ts_ms END AS t
  FROM events WHERE db = 'clinic')
WHERE owner IS NOT NULL AND t IS NOT NULL GROUP BY owner
"""

DEBOUNCE_PERSON_SQL = EVENTS_CTE + f"""
, owned AS (
  SELECT {_OWNER} AS owner, "table", seq, ts_ms FROM events
), flagged AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY owner ORDER BY ts_ms, seq) IS NULL
                   OR ts_ms - lag(ts_ms) OVER (PARTITION BY owner ORDER BY ts_ms, seq) > 60000
                 THEN 1 ELSE 0 END AS new_session
  FROM owned WHERE owner IS NOT NULL
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY owner ORDER BY ts_ms, seq) AS session_no
  FROM flagged
), sessions AS (
  SELECT owner, session_no, max(ts_ms) AS burst_end, count(*) AS events,
         arg_max("table", (ts_ms, seq, "table")) AS last_table,
         arg_max(seq, (ts_ms, seq, "table")) AS last_seq
  FROM numbered GROUP BY owner, session_no
)
SELECT owner, burst_end, events,
       CAST(sum(events) OVER (PARTITION BY owner ORDER BY session_no) AS BIGINT) AS running_events,
       last_table, last_seq
FROM sessions
"""

ORPHAN_OBS_SQL = (EVENTS_CTE + _current_cte("obs", "obs", OBS_COLS)
                  + _current_cte("enc", "encounter", ENCOUNTER_COLS)
                  + "\nSELECT obs_id, encounter_id, person_id FROM obs WHERE encounter_id IS NOT NULL "
                    "AND encounter_id NOT IN (SELECT encounter_id FROM enc WHERE encounter_id IS NOT NULL)")

FORMAT_TEMPORALS_SQL = (EVENTS_CTE + _current_cte("per", "person", PERSON_COLS)
                        + "\nSELECT person_id, strftime(birthdate, '%Y-%m-%d') AS birthdate_text, "
                          "strftime(death_date, '%Y-%m-%d %H:%M:%S') AS death_date_text, "
                          "strftime(date_created, '%Y-%m-%d %H:%M:%S') AS date_created_text FROM per")

COLUMN_CENSUS_SQL = """
SELECT column_name, list_sort(list(DISTINCT table_name)) AS tables FROM (
  SELECT lower(column_name) AS column_name, lower(table_name) AS table_name
  FROM db_columns WHERE table_schema = 'clinic')
GROUP BY column_name
"""

LAST_CHANGED_INDEX_SQL = """
WITH enc AS (
  SELECT patient_id, max(greatest(date_created, date_changed, date_voided)) AS d
  FROM db_encounter GROUP BY patient_id
)
SELECT p.patient_id, greatest(p.date_created, p.date_changed, p.date_voided, enc.d) AS date_changed,
       p.voided AS deleted
FROM db_patient p LEFT JOIN enc ON enc.patient_id = p.patient_id
"""

CHANGED_SINCE_PAGE_SQL = """
SELECT patient_id, date_changed, deleted,
       CAST(row_number() OVER (ORDER BY date_changed, patient_id) AS INTEGER) AS position
FROM (""" + LAST_CHANGED_INDEX_SQL + """) idx
WHERE date_changed IS NOT NULL
  AND (date_changed > TIMESTAMPTZ '2024-03-01 00:00:00+00'
       OR (date_changed = TIMESTAMPTZ '2024-03-01 00:00:00+00' AND patient_id > 0))
ORDER BY date_changed, patient_id
LIMIT 100
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, sum(copies) AS records, count(*) AS distinct_records,
       sum(copies - 1) AS extra_deliveries, max(copies) AS max_copies
FROM (SELECT topic, "partition", "offset", count(*) AS copies FROM change_records
      GROUP BY topic, "partition", "offset")
GROUP BY topic
"""

LOG_COMPACTION_STATS_SQL = """
WITH rec AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
  FROM change_records GROUP BY topic, "partition", "offset"
), last AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM rec WHERE key IS NOT NULL
), kept AS (
  SELECT topic, count(*) AS kept FROM last WHERE rn = 1 AND value IS NOT NULL GROUP BY topic
)
SELECT r.topic, count(*) AS records, sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS tombstones,
       sum(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS keyless, coalesce(any_value(k.kept), 0) AS kept
FROM rec r LEFT JOIN kept k ON k.topic = r.topic
GROUP BY r.topic
"""

# Unpacked capture lines: one event per distinct line text that is a keyed
# envelope with a known operation; seq is the smallest line id of the text.
LINES_CTE = r"""
WITH dl AS (
  SELECT line, min(line_id) AS seq FROM capture_lines GROUP BY line
), pl AS (
  SELECT seq, line, CASE WHEN line IS NULL THEN false WHEN NOT json_valid(line) THEN false
                         ELSE json_type(line) = 'OBJECT' END AS ok FROM dl
), lev AS (
  SELECT seq,
         json_extract_string(line, '$.value.source.name') AS server,
         json_extract_string(line, '$.value.source.db') AS db,
         json_extract_string(line, '$.value.source.table') AS "table",
         (json_extract_string(json_extract(line, '$.key'), '$.*'))[1] AS key,
         CASE json_extract_string(line, '$.value.op') WHEN 'c' THEN 'INSERT' WHEN 'i' THEN 'INSERT'
              WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'READ' END AS op,
         TRY_CAST(json_extract_string(line, '$.value.ts_ms') AS BIGINT) AS ts_ms,
         CASE WHEN json_type(line, '$.value.before') = 'OBJECT' THEN json_extract(line, '$.value.before') END AS before_j,
         CASE WHEN json_type(line, '$.value.after') = 'OBJECT' THEN json_extract(line, '$.value.after') END AS after_j
  FROM pl WHERE ok
), line_events AS (
  SELECT *, CASE WHEN op = 'DELETE' THEN before_j ELSE after_j END AS values_j
  FROM lev WHERE op IS NOT NULL
)"""

FILTER_TABLE_SQL = LINES_CTE + """
SELECT seq, "table", key, op FROM line_events WHERE "table" = 'encounter'
"""

TABLE_EVENT_COUNTS_SQL = LINES_CTE + """
SELECT "table", events, first_seq, first_op, first_ts_ms,
       CAST(row_number() OVER (ORDER BY first_ts_ms, first_seq) AS INTEGER) AS position
FROM (SELECT "table", count(*) AS events, arg_min(seq, (ts_ms, seq)) AS first_seq,
             arg_min(op, (ts_ms, seq)) AS first_op, min(ts_ms) AS first_ts_ms
      FROM line_events GROUP BY "table")
"""

SESSION_LATEST_EVENTS_SQL = LINES_CTE + """
, flagged AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 2000 THEN 1 ELSE 0 END AS new_session
  FROM line_events WINDOW w AS (PARTITION BY server, db, "table", key ORDER BY ts_ms, seq)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY server, db, "table", key ORDER BY ts_ms, seq) AS session_no
  FROM flagged
)
SELECT server, db, "table", key, min(ts_ms) AS session_start, max(ts_ms) AS session_end,
       count(*) AS events, arg_max(op, (ts_ms, seq)) AS op, arg_max(seq, (ts_ms, seq)) AS seq,
       max(ts_ms) AS ts_ms
FROM numbered GROUP BY server, db, "table", key, session_no
"""

MERGED_SITE_EVENTS_SQL = EVENTS_CTE + ", " + LINES_CTE.replace("WITH dl AS", "dl AS", 1) + """
SELECT 'records' AS origin, "partition", seq, server, db, "table", key, op, ts_ms FROM events
UNION ALL
SELECT 'lines' AS origin, CAST(NULL AS INTEGER) AS "partition", seq, server, db, "table", key, op, ts_ms
FROM line_events
"""

ENTITY_KEYS_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq, server, {_txt('values_j', 'uuid')} AS uuid,
       {_ts(_txt('values_j', 'date_created'))} AS date_created,
       {_long(_txt('values_j', 'person_id'))} AS person_id,
       {_long(_txt('values_j', 'patient_id'))} AS patient_id,
       {_long(_txt('values_j', 'encounter_id'))} AS encounter_id,
       {_long(_txt('values_j', 'visit_id'))} AS visit_id,
       {_long(_txt('values_j', 'patient_program_id'))} AS patient_program_id,
       coalesce({_long(_txt('values_j', 'person_id'))}, {_long(_txt('values_j', 'patient_id'))}) AS owner
FROM events
"""

TYPED_PERSON_IMAGES_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq, op,
       {_typed('values_j', [("person_id", "long"), ("gender", "string"), ("birthdate", "date"),
                            ("dead", "bool"), ("voided", "bool"), ("date_created", "ts")])}
FROM events WHERE server = 'emr_east' AND db = 'clinic' AND "table" = 'person'
"""

RELATIONSHIP_FANOUT_SQL = EVENTS_CTE + f"""
SELECT topic, "partition", seq, 'a' AS side, "table",
       {_long(_txt('values_j', 'person_a'))} AS person_id, {_long(_txt('values_j', 'person_b'))} AS related_to
FROM events WHERE "table" = 'relationship'
UNION ALL
SELECT topic, "partition", seq, 'b' AS side, "table",
       {_long(_txt('values_j', 'person_b'))} AS person_id, {_long(_txt('values_j', 'person_a'))} AS related_to
FROM events WHERE "table" = 'relationship'
UNION ALL
SELECT topic, "partition", seq, NULL AS side, "table",
       {_long(_txt('values_j', 'person_id'))} AS person_id, CAST(NULL AS BIGINT) AS related_to
FROM events WHERE "table" <> 'relationship'
"""

LOOKUP_ENRICH_SQL = (EVENTS_CTE + _current_cte("visits", "visit", [("visit_id", "long"), ("patient_id", "long")])
                     + f"""
SELECT e.topic, e."partition", e.seq, e.visit_id, coalesce(e.patient_id, v.patient_id) AS patient_id
FROM (SELECT topic, "partition", seq, {_long(_txt('values_j', 'visit_id'))} AS visit_id,
             {_long(_txt('values_j', 'patient_id'))} AS patient_id
      FROM events WHERE server = 'emr_east' AND db = 'clinic' AND "table" = 'visit_attribute') e
LEFT JOIN (SELECT visit_id, min(patient_id) AS patient_id FROM visits GROUP BY visit_id) v
       ON v.visit_id = e.visit_id
""")

COLUMN_CENSUS_FROM_LOG_SQL = EVENTS_CTE + """
SELECT column_name, list_sort(list(DISTINCT table_name)) AS tables FROM (
  SELECT lower(unnest(json_keys(coalesce(before_j, '{}')) || json_keys(coalesce(after_j, '{}')))) AS column_name,
         lower("table") AS table_name
  FROM events WHERE db = 'clinic')
GROUP BY column_name
"""

COLLECT_ROW_EVENTS_SQL = EVENTS_CTE + """
SELECT server, db, "table", key, count(*) AS events,
       list(op ORDER BY seq, "partition") AS ops, list(seq ORDER BY seq, "partition") AS seqs
FROM events GROUP BY server, db, "table", key
"""

SNAPSHOT_THEN_TAIL_SQL = EVENTS_CTE + """
SELECT 'snapshot' AS source_part, CAST(encounter_id AS VARCHAR) AS key, 'READ' AS op,
       CAST(0 AS BIGINT) AS seq, CAST(NULL AS INTEGER) AS "partition"
FROM db_encounter
UNION ALL
SELECT 'tail', key, op, seq + 1, "partition" FROM events
WHERE server = 'emr_east' AND db = 'clinic' AND "table" = 'encounter'
  AND op IN ('INSERT', 'UPDATE', 'DELETE') AND record_ts > TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

PERSON_SESSION_JOIN_SQL = EVENTS_CTE + f"""
, sides AS (
  SELECT TRY_CAST(key AS BIGINT) AS person_id, 'L' AS side, "table", "partition", seq, ts_ms
  FROM events WHERE "table" = 'person'
  UNION ALL
  SELECT {_long(_txt('values_j', 'person_id'))}, 'R', "table", "partition", seq, ts_ms
  FROM events WHERE "table" IN ('person_name', 'person_address', 'person_attribute')
), flagged AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 2000 THEN 1 ELSE 0 END AS ns
  FROM sides WHERE person_id IS NOT NULL
  WINDOW w AS (PARTITION BY person_id ORDER BY ts_ms, seq, side, "table", "partition")
), numbered AS (
  SELECT *, sum(ns) OVER (PARTITION BY person_id ORDER BY ts_ms, seq, side, "table", "partition") AS sn
  FROM flagged
), sessions AS (
  SELECT *, min(ts_ms) OVER (PARTITION BY person_id, sn) AS session_start FROM numbered
)
SELECT l.person_id, l.session_start, l.seq AS person_seq, r."table" AS other_table,
       r."partition" AS other_partition, r.seq AS other_seq
FROM sessions l JOIN sessions r
  ON l.person_id = r.person_id AND l.sn = r.sn AND l.side = 'L' AND r.side = 'R'
"""


PREFERRED_EVENT_SQL = EVENTS_CTE + f"""
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY server, db, "table", key
                                 ORDER BY ts_ms DESC NULLS LAST, seq DESC, "partition" DESC) AS rn
    FROM events WHERE server = 'emr_east' AND db = 'clinic' AND "table" = 'person_name') WHERE rn = 1
), flagged AS (
  SELECT {_long(_txt('values_j', 'person_id'))} AS person_id,
         {_long(_txt('values_j', 'person_name_id'))} AS person_name_id, op, seq, ts_ms,
         (op = 'DELETE' OR coalesce({_bool(_txt('values_j', 'voided'))}, false)) AS deleted,
         coalesce({_bool(_txt('values_j', 'preferred'))}, false) AS pref,
         {_long(_txt('values_j', 'date_created'))} AS created
  FROM latest
)
SELECT person_id, person_name_id, op, seq, deleted FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY deleted ASC,
            CASE WHEN deleted THEN NULL ELSE pref END DESC NULLS LAST,
            CASE WHEN deleted THEN NULL ELSE created END DESC NULLS LAST,
            ts_ms DESC, seq DESC) AS prn
  FROM flagged WHERE person_id IS NOT NULL) WHERE prn = 1
"""

def _parent(table: str, cols: list[tuple]) -> str:
    return _current_cte(table + "_cur", table, cols)


PROPAGATE_KEYS_SQL = (EVENTS_CTE
                      + _parent("patient_program", [("patient_program_id", "long"), ("patient_id", "long")])
                      + _parent("visit", [("visit_id", "long"), ("patient_id", "long")])
                      + _parent("orders", [("order_id", "long"), ("patient_id", "long"), ("encounter_id", "long")])
                      + _parent("allergy", [("allergy_id", "long"), ("patient_id", "long")]) + f"""
, ids AS (
  SELECT topic, "partition", seq, "table",
         {_long(_txt('values_j', 'person_id'))} AS p0, {_long(_txt('values_j', 'patient_id'))} AS q0,
         {_long(_txt('values_j', 'encounter_id'))} AS encounter_id,
         {_long(_txt('values_j', 'patient_program_id'))} AS patient_program_id,
         {_long(_txt('values_j', 'visit_id'))} AS visit_id,
         {_long(_txt('values_j', 'order_id'))} AS order_id,
         {_long(_txt('values_j', 'allergy_id'))} AS allergy_id
  FROM events WHERE db = 'clinic'
)
SELECT i.topic, i."partition", i.seq, i."table", coalesce(i.p0, i.q0) AS person_id,
       coalesce(i.q0, i.p0, pp.patient_id, v.patient_id, o.patient_id, a.patient_id) AS patient_id,
       coalesce(i.encounter_id, o.encounter_id) AS encounter_id
FROM ids i
LEFT JOIN (SELECT patient_program_id, min(patient_id) AS patient_id FROM patient_program_cur
           GROUP BY patient_program_id) pp ON pp.patient_program_id = i.patient_program_id
LEFT JOIN (SELECT visit_id, min(patient_id) AS patient_id FROM visit_cur GROUP BY visit_id) v
       ON v.visit_id = i.visit_id
LEFT JOIN (SELECT order_id, min(patient_id) AS patient_id, min(encounter_id) AS encounter_id
           FROM orders_cur GROUP BY order_id) o ON o.order_id = i.order_id
LEFT JOIN (SELECT allergy_id, min(patient_id) AS patient_id FROM allergy_cur GROUP BY allergy_id) a
       ON a.allergy_id = i.allergy_id
""")

REPLAY_PROGRESS_SQL = EVENTS_CTE + """
, w AS (
  SELECT "table", make_timestamp(CAST(floor(epoch_us(record_ts) / 10000000) AS BIGINT) * 10000000) AS window_start,
         count(*) AS events, min(record_ts) AS first_in_window
  FROM events GROUP BY "table", window_start
)
SELECT "table", window_start, events,
       CAST(sum(events) OVER (PARTITION BY "table" ORDER BY window_start) AS BIGINT) AS cumulative,
       min(first_in_window) OVER (PARTITION BY "table") AS first_seen
FROM w
"""

COLUMN_CHANGES_SQL = EVENTS_CTE + """
, names AS (
  SELECT DISTINCT topic, "partition", seq, before_j, after_j,
         unnest(json_keys(coalesce(before_j, '{}')) || json_keys(coalesce(after_j, '{}'))) AS field
  FROM events
)
SELECT topic, "partition", seq, field AS "column",
       json_extract_string(before_j, '$."' || field || '"') AS old,
       json_extract_string(after_j, '$."' || field || '"') AS new
FROM names
WHERE json_extract_string(before_j, '$."' || field || '"')
      IS DISTINCT FROM json_extract_string(after_j, '$."' || field || '"')
"""

ENCOUNTER_MIRROR_SQL = LINES_CTE + f"""
, enc AS (
  SELECT *, lower({_txt('values_j', 'uuid')}) AS id FROM line_events WHERE lower("table") = 'encounter'
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                 FROM enc WHERE id IS NOT NULL) WHERE rn = 1 AND op <> 'DELETE'
)
SELECT id, server AS server_id,
       {_typed('after_j', [("encounter_id", "long"), ("encounter_type", "long"), ("patient_id", "long"),
                           ("location_id", "long"), ("form_id", "long"), ("encounter_datetime", "ts"),
                           ("creator", "long"), ("date_created", "ts")])},
       CAST({_bool(_txt('after_j', 'voided'))} AS INTEGER) AS voided,
       {_typed('after_j', [("voided_by", "long"), ("date_voided", "ts"), ("void_reason", "string"),
                           ("changed_by", "long"), ("date_changed", "ts"), ("visit_id", "long")])}
FROM last
"""

DOCUMENT_STATS_SQL = (EVENTS_CTE + _current_cte("pat", "patient", PATIENT_COLS)
                      + "\nSELECT count(*) AS documents, count(DISTINCT patient_id) AS patients FROM pat")


# Name of each job -> its reference SQL.
PATIENTS_BY_DECADE_SQL = f"""
SELECT gender, CAST(year(birthdate) // 10 * 10 AS INTEGER) AS birth_decade, count(*) AS patients,
       count(*) FILTER (WHERE dead) AS dead
FROM ({PATIENT_FLAT_TABLE_SQL}) GROUP BY ALL
"""

BY_QUERY = {
    "current_person": CURRENT_PERSON_SQL,
    "current_person_name": CURRENT_PERSON_NAME_SQL,
    "current_encounter": CURRENT_ENCOUNTER_SQL,
    "current_obs": CURRENT_OBS_SQL,
    "active_patients": ACTIVE_PATIENTS_SQL,
    "live_gender_count": LIVE_GENDER_COUNT_SQL,
    "preferred_name": PREFERRED_NAME_SQL,
    "preferred_address": PREFERRED_ADDRESS_SQL,
    "typed_identifiers": TYPED_IDENTIFIERS_SQL,
    "preferred_identifier": PREFERRED_IDENTIFIER_SQL,
    "patient_person": PATIENT_PERSON_SQL,
    "patient_flat_table": PATIENT_FLAT_TABLE_SQL,
    "patient_flat_as_of": PATIENT_FLAT_AS_OF_SQL,
    "live_patient_count": LIVE_PATIENT_COUNT_SQL,
    "scan_topics": SCAN_TOPICS_SQL,
    "decode_rejects": DECODE_REJECTS_SQL,
    "compact_change_log": COMPACT_CHANGE_LOG_SQL,
    "table_operation_counts": TABLE_OPERATION_COUNTS_SQL,
    "latest_event": LATEST_EVENT_SQL,
    "row_version_history": ROW_VERSION_HISTORY_SQL,
    "out_of_order_events": OUT_OF_ORDER_EVENTS_SQL,
    "classify_events": CLASSIFY_EVENTS_SQL,
    "capture_allowlist": CAPTURE_ALLOWLIST_SQL,
    "person_events": PERSON_EVENTS_SQL,
    "encounter_events": ENCOUNTER_EVENTS_SQL,
    "patient_events": PATIENT_EVENTS_SQL,
    "program_events": PROGRAM_EVENTS_SQL,
    "drop_voided_snapshot": DROP_VOIDED_SNAPSHOT_SQL,
    "alias_person_patient": ALIAS_PERSON_PATIENT_SQL,
    "last_changed_from_events": LAST_CHANGED_FROM_EVENTS_SQL,
    "debounce_person": DEBOUNCE_PERSON_SQL,
    "orphan_obs": ORPHAN_OBS_SQL,
    "format_temporals": FORMAT_TEMPORALS_SQL,
    "column_census": COLUMN_CENSUS_SQL,
    "last_changed_index": LAST_CHANGED_INDEX_SQL,
    "changed_since_page": CHANGED_SINCE_PAGE_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "log_compaction_stats": LOG_COMPACTION_STATS_SQL,
    "filter_table": FILTER_TABLE_SQL,
    "table_event_counts": TABLE_EVENT_COUNTS_SQL,
    "session_latest_events": SESSION_LATEST_EVENTS_SQL,
    "merged_site_events": MERGED_SITE_EVENTS_SQL,
    "entity_keys": ENTITY_KEYS_SQL,
    "typed_person_images": TYPED_PERSON_IMAGES_SQL,
    "relationship_fanout": RELATIONSHIP_FANOUT_SQL,
    "lookup_enrich": LOOKUP_ENRICH_SQL,
    "column_census_from_log": COLUMN_CENSUS_FROM_LOG_SQL,
    "collect_row_events": COLLECT_ROW_EVENTS_SQL,
    "snapshot_then_tail": SNAPSHOT_THEN_TAIL_SQL,
    "person_session_join": PERSON_SESSION_JOIN_SQL,
    "preferred_event": PREFERRED_EVENT_SQL,
    "propagate_keys": PROPAGATE_KEYS_SQL,
    "replay_progress": REPLAY_PROGRESS_SQL,
    "column_changes": COLUMN_CHANGES_SQL,
    "encounter_mirror": ENCOUNTER_MIRROR_SQL,
    "document_stats": DOCUMENT_STATS_SQL,
    "patient_search_index": PATIENT_FLAT_TABLE_SQL,
    "patient_flat_stream": PATIENT_FLAT_TABLE_SQL,
    "upsert_changelog_readback": PATIENT_FLAT_TABLE_SQL,
    "sql_over_changes": PATIENTS_BY_DECADE_SQL,
}
