"""Reference SQL (DuckDB dialect) for the pattern history and settings jobs."""

from habitus.plans.mining_sql import contexts_cte, routine_sql


def _ts(iso: str) -> str:
    return f"TIMESTAMPTZ '{iso}'"


def recorded_run_sql(cut_off: str) -> str:
    """Daily routines mined over records uploaded by ``cut_off`` (ISO text), stamped with it."""
    t = _ts(cut_off)
    mined = routine_sql(contexts=contexts_cte(as_of=t, uploaded_by=t))
    return f"SELECT pattern, frequency, {t} AS discovered_in FROM ({mined})"


RECORDED_HISTORY_SQL = recorded_run_sql("2025-11-01 00:00:00+00")

# Weekly cut-offs from 2025-09-08 to 2025-12-01 inclusive.
WEEKLY_CUT_OFFS = [
    "2025-09-08", "2025-09-15", "2025-09-22", "2025-09-29", "2025-10-06", "2025-10-13", "2025-10-20",
    "2025-10-27", "2025-11-03", "2025-11-10", "2025-11-17", "2025-11-24", "2025-12-01",
]

BACKFILL_SQL = "\nUNION ALL\n".join(recorded_run_sql(f"{d} 00:00:00+00") for d in WEEKLY_CUT_OFFS)

TIMELINE_SQL = f"""
SELECT pattern, list({{'discovered_in': discovered_in, 'frequency': frequency}} ORDER BY discovered_in) AS timeline
FROM ({BACKFILL_SQL}) GROUP BY pattern
"""

FREQUENCY_CHANGES_SQL = f"""
SELECT coalesce(b.pattern, a.pattern) AS pattern, b.frequency AS frequency_before, a.frequency AS frequency_after,
       a.frequency - b.frequency AS change,
       CASE WHEN b.frequency IS NULL THEN 'new' WHEN a.frequency IS NULL THEN 'gone'
            WHEN a.frequency > b.frequency THEN 'up' WHEN a.frequency < b.frequency THEN 'down' ELSE 'same' END AS status
FROM ({recorded_run_sql("2025-10-01 00:00:00+00")}) b
FULL OUTER JOIN ({recorded_run_sql("2025-11-01 00:00:00+00")}) a ON a.pattern = b.pattern
"""

_WS = "[ \\t\\n\\x0B\\f\\r]*"
_DECIMAL = f"^{_WS}[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}$"

VALIDATED_SETTINGS_SQL = f"""
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_matches(timeinterval, '^[+-]?[0-9]+$') THEN TRY_CAST(timeinterval AS BIGINT) END AS iv,
    CASE WHEN regexp_matches(maxlength, '^[+-]?[0-9]+$') THEN TRY_CAST(maxlength AS BIGINT) END AS ml,
    CASE WHEN regexp_matches(minsupport, '{_DECIMAL}') THEN TRY_CAST(trim(minsupport, ' \t\n' || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS ms
  FROM run_settings
), checked AS (
  SELECT *, CASE
    WHEN source IS NULL OR source NOT IN ('FILE', 'DB') THEN 'source'
    WHEN iv IS NULL OR iv <= 0 THEN 'timeinterval'
    WHEN patternstrategy IS DISTINCT FROM 'PREFIXSPAM' THEN 'patternstrategy'
    WHEN ml IS NULL OR ml < 1 THEN 'maxlength'
    WHEN ms IS NULL OR isnan(ms) OR ms <= 0 OR ms > 1 THEN 'minsupport'
  END AS error FROM typed
)
SELECT setting_id, error IS NULL AS valid, error,
  CASE WHEN error IS NULL THEN source END AS source,
  CASE WHEN error IS NULL THEN iv END AS interval_ms,
  CASE WHEN error IS NULL THEN coalesce(lower(deletefileafterimport) = 'true', false) END AS delete_after_import,
  CASE WHEN error IS NULL THEN coalesce(lower(incrementalimport) = 'true', false) END AS incremental_import,
  CASE WHEN error IS NULL THEN filepath END AS filepath,
  CASE WHEN error IS NULL THEN patternstrategy END AS strategy,
  CASE WHEN error IS NULL THEN ml END AS max_length,
  CASE WHEN error IS NULL THEN ms END AS min_support,
  run_at
FROM checked
"""
