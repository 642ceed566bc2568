"""Reference SQL (DuckDB dialect) for the import jobs in ``import_jobs``."""

from habitus.plans.mining_sql import AS_OF, COMPOSED_CONTEXTS_SQL, routine_sql

_DAY = "CAST(time AT TIME ZONE 'UTC' AS DATE)"

IMPORTED_CONTEXTS_SQL = f"SELECT *, {_DAY} AS day, 'import-1' AS import_id FROM ({COMPOSED_CONTEXTS_SQL})"

SCANNED_HISTORY_SQL = f"""
SELECT c.*, {_DAY} AS day, i.import_id FROM ({COMPOSED_CONTEXTS_SQL}) c, (VALUES ('a'), ('b')) i(import_id)
"""

REPLACED_HISTORY_SQL = f"""
SELECT *, {_DAY} AS day, 'reload-1' AS import_id FROM ({COMPOSED_CONTEXTS_SQL})
WHERE time >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""

COMPACTED_HISTORY_SQL = f"SELECT DISTINCT ON (context_id) *, {_DAY} AS day, 'a' AS import_id FROM ({COMPOSED_CONTEXTS_SQL})"

WITHOUT_HUB_SQL = f"SELECT * FROM ({IMPORTED_CONTEXTS_SQL}) WHERE entity.id <> 'hub-5e2a91c07d3b'"

MIGRATED_DOCUMENTS_SQL = f"""
SELECT *, {_DAY} AS day, 'migration-1' AS import_id FROM (
  SELECT DISTINCT ON (context_id) c.* REPLACE (date_trunc('second', uploaded_at) AS time)
  FROM ({COMPOSED_CONTEXTS_SQL}) c JOIN (SELECT DISTINCT context_id, uploaded_at FROM context_log) USING (context_id))
"""

_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Contexts of the first delivery of every file name, refused lines left out.
_FEED_CONTEXTS = f"""
first AS MATERIALIZED (
  SELECT * FROM context_feed f
  WHERE delivered_at = (SELECT min(delivered_at) FROM context_feed g WHERE g.file_name = f.file_name)
),
typed AS MATERIALIZED (
  SELECT feed_id, payload::JSON AS j, json_type(payload::JSON, '$.time') AS tt
  FROM first
  WHERE NOT (payload IS NULL OR regexp_matches(payload, '^[ \\t\\n\\x0B\\f\\r]*$'))
    AND coalesce(json_valid(payload), false) AND json_type(payload::JSON) = 'OBJECT'
    AND json_type(payload::JSON, '$.entity.id') IS NOT DISTINCT FROM 'VARCHAR'
),
timed AS MATERIALIZED (
  SELECT *, json_extract_string(j, '$.time') AS ts,
         CASE WHEN tt IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN make_timestamp(round(json_extract(j, '$.time')::DOUBLE * 1000)::BIGINT)::TIMESTAMPTZ
              WHEN tt = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.time'), '{_ZONED}') THEN json_extract_string(j, '$.time')::TIMESTAMPTZ
              WHEN tt = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.time'), '{_LOCAL}') THEN (json_extract_string(j, '$.time') || 'Z')::TIMESTAMPTZ
         END AS parsed
  FROM typed
),
contexts AS MATERIALIZED (
  SELECT feed_id AS context_id,
         {{'id': json_extract_string(j, '$.entity.id'), 'name': json_extract_string(j, '$.entity.name')}} AS entity,
         coalesce(parsed, {AS_OF}) AS time,
         CASE WHEN json_type(j, '$.location') = 'OBJECT' AND cardinality(json_keys(j, '$.location')) > 0
              THEN json_extract(j, '$.location')::MAP(VARCHAR, VARCHAR) END AS location,
         CASE WHEN json_type(j, '$.situation') = 'OBJECT' AND cardinality(json_keys(j, '$.situation')) > 0
              THEN json_extract(j, '$.situation')::MAP(VARCHAR, VARCHAR) END AS situation
  FROM timed
  WHERE tt IS NULL OR tt = 'NULL' OR parsed IS NOT NULL
)"""

FEED_CONTEXTS_SQL = f"WITH {_FEED_CONTEXTS} SELECT *, {_DAY} AS day, 'import-1' AS import_id FROM contexts"

FEED_ROUTINES_SQL = routine_sql(contexts=_FEED_CONTEXTS)
