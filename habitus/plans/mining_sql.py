"""Reference SQL (DuckDB dialect) for the mining jobs in ``mining_jobs``.

Each constant states, over the raw tables registered as views under their
names, what one job returns. Tests run them in DuckDB and compare. The
routine miner here is a level-wise search that keeps, per sequence and
pattern, the earliest position where the pattern ends; extensions that
repeat a step are pruned, which is exact for patterns of pairwise
different steps because every prefix of such a pattern is one too.
"""

AS_OF = "TIMESTAMPTZ '2025-12-01 00:00:00+00'"
DAY_US = 86_400_000_000

def contexts_cte(as_of: str = AS_OF, uploaded_by: str | None = None) -> str:
    """Composed contexts; with ``uploaded_by`` only records uploaded at or before it."""
    arrived = f" AND uploaded_at <= {uploaded_by}" if uploaded_by else ""
    return f"""
contexts AS MATERIALIZED (
  SELECT context_id,
         {{'id': entity_id, 'name': entity_name}} AS entity,
         coalesce(observed_at, {as_of}) AS time,
         CASE WHEN cardinality(location) > 0 THEN location END AS location,
         CASE WHEN cardinality(situation) > 0 THEN situation END AS situation
  FROM context_log WHERE entity_id IS NOT NULL{arrived}
)"""


_CONTEXTS = contexts_cte()

COMPOSED_CONTEXTS_SQL = f"WITH {_CONTEXTS} SELECT * FROM contexts"

_ALL_ITEMS = """
itemsets AS MATERIALIZED (
  SELECT entity.id AS entity_id, time, context_id, items FROM (
    SELECT *, list_sort(list_concat(
      coalesce([concat('location.', e.key, '=', e.value) FOR e IN map_entries(location) IF e.value IS NOT NULL], []),
      coalesce([concat('situation.', e.key, '=', e.value) FOR e IN map_entries(situation) IF e.value IS NOT NULL], [])
    )) AS items FROM contexts)
  WHERE len(items) > 0
)"""

CONTEXT_ITEMSETS_SQL = f"WITH {_CONTEXTS}, {_ALL_ITEMS} SELECT * FROM itemsets"

_NO_DOOR = "NOT list_bool_or([coalesce(contains(x, 'Door'), false) FOR x IN items])"

EXCLUDED_ITEMSETS_SQL = f"WITH {_CONTEXTS}, {_ALL_ITEMS} SELECT * FROM itemsets WHERE {_NO_DOOR}"

_WINDOW = f"to_timestamp((epoch_us(time) - (((epoch_us(time) % {DAY_US}) + {DAY_US}) % {DAY_US})) / 1000000)"

DAILY_SEQUENCES_SQL = f"""
WITH {_CONTEXTS}, {_ALL_ITEMS}
SELECT entity_id, {_WINDOW} AS window_start,
       list(items ORDER BY time, context_id, items) AS sequence
FROM itemsets GROUP BY ALL
"""

_FUSE = "[[array_to_string(list_filter(s, lambda x: x IS NOT NULL), ',')] FOR s IN sequence]"

FUSED_DAILY_SEQUENCES_SQL = f"""
WITH seqs AS ({DAILY_SEQUENCES_SQL})
SELECT entity_id, window_start, {_FUSE} AS sequence FROM seqs
"""


def _routine_items(keys: list[tuple[str, str]]) -> str:
    parts = ", ".join(
        f"CASE WHEN {col}['{key}'] IS NOT NULL THEN concat('{col}.{key}=', {col}['{key}']) END" for col, key in keys
    )
    return f"""
itemsets AS MATERIALIZED (
  SELECT entity.id AS entity_id, time, context_id, items FROM (
    SELECT *, list_sort(list_filter([{parts}], lambda x: x IS NOT NULL)) AS items FROM contexts)
  WHERE len(items) > 0 AND {_NO_DOOR}
)"""


_ROOM_ACT = [("location", "room"), ("situation", "act")]


def _routine_steps(time_filter: str = "TRUE", support: float = 0.03) -> str:
    return f"""
steps AS MATERIALIZED (
  SELECT entity_id, {_WINDOW} AS ws,
         row_number() OVER (PARTITION BY entity_id, {_WINDOW} ORDER BY time, context_id, items) AS pos,
         array_to_string(items, ',') AS step
  FROM itemsets WHERE {time_filter}
),
threshold AS MATERIALIZED (
  SELECT ceil(count(DISTINCT (entity_id, ws)) * {support}::DOUBLE) AS t FROM steps
)"""


def _levels(n: int, repeats: bool = False) -> str:
    """Frequent patterns of 1 to ``n`` steps; with ``repeats`` a step may occur again."""
    new_step = "TRUE" if repeats else "NOT list_contains(l.p, s.step)"
    parts = [
        """
l1 AS MATERIALIZED (SELECT entity_id, ws, [step] AS p, min(pos) AS e FROM steps GROUP BY ALL),
f1 AS MATERIALIZED (SELECT p FROM l1 GROUP BY p HAVING count(*) >= (SELECT t FROM threshold))"""
    ]
    for k in range(2, n + 1):
        parts.append(
            f"""
l{k} AS MATERIALIZED (
  SELECT l.entity_id, l.ws, list_append(l.p, s.step) AS p, min(s.pos) AS e
  FROM l{k - 1} l SEMI JOIN f{k - 1} f ON l.p = f.p
  JOIN steps s ON s.entity_id = l.entity_id AND s.ws = l.ws AND s.pos > l.e
  WHERE {new_step}
  GROUP BY ALL
),
f{k} AS MATERIALIZED (SELECT p FROM l{k} GROUP BY p HAVING count(*) >= (SELECT t FROM threshold))"""
        )
    return ",".join(parts)


def routine_sql(keys=_ROOM_ACT, time_filter: str = "TRUE", steps: int = 6, contexts: str = _CONTEXTS) -> str:
    """Patterns of ``steps`` pairwise different fused steps with frequency >= ceil(0.03 N)."""
    return f"""
WITH {contexts}, {_routine_items(keys)}, {_routine_steps(time_filter)}, {_levels(steps)}
SELECT [[x] FOR x IN p] AS pattern, count(*) AS frequency
FROM l{steps} SEMI JOIN f{steps} USING (p) GROUP BY p
"""


def routine_matches_sql(keys=_ROOM_ACT, steps: int = 6) -> str:
    """Sequences (entity-days) containing each frequent routine."""
    return f"""
WITH {_CONTEXTS}, {_routine_items(keys)}, {_routine_steps()}, {_levels(steps)}
SELECT entity_id, ws AS window_start, [[x] FOR x IN p] AS pattern
FROM l{steps} SEMI JOIN f{steps} USING (p)
"""


DAILY_ROUTINES_SQL = routine_sql()
ACTIVITY_ROUTINES_SQL = routine_sql([("situation", "act")])
ROUTINES_IN_OCTOBER_SQL = routine_sql(
    time_filter="time >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-11-01 00:00:00+00'"
)
ROUTINE_MATCHES_SQL = routine_matches_sql()

ENTITY_ROUTINE_DAYS_SQL = f"""
WITH m AS ({ROUTINE_MATCHES_SQL})
SELECT entity_id, pattern, count(*) AS days FROM m GROUP BY ALL
"""

TOP_ROUTINES_SQL = f"""
WITH r AS ({DAILY_ROUTINES_SQL})
SELECT pattern, frequency, rank FROM (
  SELECT *, rank() OVER (ORDER BY frequency DESC) AS rank FROM r) WHERE rank <= 20
"""

ITEM_SUPPORT_SQL = f"""
WITH {_CONTEXTS}, {_ALL_ITEMS},
kept AS (SELECT entity_id, {_WINDOW} AS ws, items FROM itemsets WHERE {_NO_DOOR}),
n AS (SELECT count(DISTINCT (entity_id, ws)) AS n FROM kept)
SELECT item, count(DISTINCT (entity_id, ws)) AS sequences,
       count(DISTINCT (entity_id, ws)) / (SELECT n FROM n) AS share
FROM (SELECT entity_id, ws, unnest(items) AS item FROM kept) GROUP BY item
"""

SEQUENCE_LENGTH_PROFILE_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)},
days AS (SELECT entity_id, {_WINDOW} AS ws, count(*) AS steps FROM itemsets GROUP BY ALL)
SELECT entity_id, count(*) AS sequences, sum(steps)::BIGINT AS steps, max(steps) AS longest
FROM days GROUP BY entity_id
"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT context_id, entity_id, observed_at, uploaded_at FROM context_log
WHERE observed_at < TIMESTAMPTZ '2025-11-01 00:00:00+00' AND uploaded_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
"""

_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

REFUSED_RECORDS_SQL = f"""
SELECT 'context_log' AS source, context_id AS record_id, 'missing_entity' AS reason
FROM context_log WHERE entity_id IS NULL
UNION ALL
SELECT 'context_feed', feed_id, reason FROM (
  SELECT feed_id, CASE
    WHEN payload IS NULL OR regexp_matches(payload, '^[ \\t\\n\\x0B\\f\\r]*$') THEN 'empty_line'
    WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload::JSON) <> 'OBJECT' THEN 'not_json'
    WHEN json_type(payload::JSON, '$.entity.id') IS DISTINCT FROM 'VARCHAR' THEN 'missing_entity'
    WHEN json_type(payload::JSON, '$.time') IS NULL OR json_type(payload::JSON, '$.time') = 'NULL' THEN NULL
    WHEN json_type(payload::JSON, '$.time') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN NULL
    WHEN json_type(payload::JSON, '$.time') = 'VARCHAR'
         AND (regexp_matches(payload::JSON ->> '$.time', '{_ZONED}')
              OR regexp_matches(payload::JSON ->> '$.time', '{_LOCAL}')) THEN NULL
    ELSE 'bad_time' END AS reason
  FROM context_feed)
WHERE reason IS NOT NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT source, reason, count(*) AS records FROM ({REFUSED_RECORDS_SQL}) GROUP BY ALL
"""

ROUTINE_START_HOURS_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)}, {_routine_steps()}, {_levels(6)},
starts AS (SELECT entity_id, {_WINDOW} AS ws, min(time) AS first_time FROM itemsets GROUP BY ALL),
m AS (SELECT entity_id, ws, [[x] FOR x IN p] AS pattern FROM l6 SEMI JOIN f6 USING (p))
SELECT m.pattern, ((epoch_us(s.first_time) % {DAY_US}) // 3600000000)::INTEGER AS hour, count(*) AS days
FROM m JOIN starts s USING (entity_id, ws) GROUP BY ALL
"""


def _entity_levels(n: int) -> str:
    parts = [
        """
needs AS MATERIALIZED (
  SELECT entity_id, count(DISTINCT ws) AS sequences, ceil(count(DISTINCT ws) * 0.5::DOUBLE) AS need
  FROM steps GROUP BY entity_id
),
h1 AS MATERIALIZED (SELECT entity_id, ws, [step] AS p, min(pos) AS e FROM steps GROUP BY ALL),
g1 AS MATERIALIZED (
  SELECT h.entity_id, h.p, count(*) AS frequency FROM h1 h JOIN needs USING (entity_id)
  GROUP BY h.entity_id, h.p, needs.need HAVING count(*) >= needs.need
)"""
    ]
    for k in range(2, n + 1):
        parts.append(
            f"""
h{k} AS MATERIALIZED (
  SELECT l.entity_id, l.ws, list_append(l.p, s.step) AS p, min(s.pos) AS e
  FROM h{k - 1} l SEMI JOIN g{k - 1} g ON l.entity_id = g.entity_id AND l.p = g.p
  JOIN steps s ON s.entity_id = l.entity_id AND s.ws = l.ws AND s.pos > l.e
  GROUP BY ALL
),
g{k} AS MATERIALIZED (
  SELECT h.entity_id, h.p, count(*) AS frequency FROM h{k} h JOIN needs USING (entity_id)
  GROUP BY h.entity_id, h.p, needs.need HAVING count(*) >= needs.need
)"""
        )
    return ",".join(parts)


# Per-entity habits: patterns of 1 to 3 fused steps (repeats allowed) on at
# least half of the entity's day sequences.
ENTITY_HABITS_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)}, {_routine_steps()}, {_entity_levels(3)}
SELECT g.entity_id, [[x] FOR x IN g.p] AS pattern, g.frequency, n.sequences
FROM (SELECT * FROM g1 UNION ALL SELECT * FROM g2 UNION ALL SELECT * FROM g3) g JOIN needs n USING (entity_id)
"""


# How many of its entity's habits each day keeps, from the level tables of the habits.
HABIT_ADHERENCE_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)}, {_routine_steps()}, {_entity_levels(3)},
habits AS (SELECT entity_id, p FROM g1 UNION ALL SELECT entity_id, p FROM g2 UNION ALL SELECT entity_id, p FROM g3),
held AS (SELECT entity_id, ws, p FROM h1 UNION ALL SELECT entity_id, ws, p FROM h2 UNION ALL SELECT entity_id, ws, p FROM h3),
kept AS (SELECT entity_id, ws, count(*) AS kept FROM held SEMI JOIN habits USING (entity_id, p) GROUP BY ALL)
SELECT d.entity_id, d.ws AS window_start, h.habits, coalesce(k.kept, 0) AS kept, coalesce(k.kept, 0) / h.habits AS share
FROM (SELECT DISTINCT entity_id, ws FROM steps) d
JOIN (SELECT entity_id, count(*) AS habits FROM habits GROUP BY ALL) h USING (entity_id)
LEFT JOIN kept k USING (entity_id, ws)
"""


# Unfused routines: steps keep their items apart, so a pattern step (one
# item) matches any step holding it; six different single items, support 0.05.
UNFUSED_ROUTINES_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)},
numbered AS MATERIALIZED (
  SELECT entity_id, {_WINDOW} AS ws,
         row_number() OVER (PARTITION BY entity_id, {_WINDOW} ORDER BY time, context_id, items) AS pos, items
  FROM itemsets
),
steps AS MATERIALIZED (SELECT entity_id, ws, pos, unnest(list_distinct(items)) AS step FROM numbered),
threshold AS MATERIALIZED (SELECT ceil(count(DISTINCT (entity_id, ws)) * 0.05::DOUBLE) AS t FROM numbered),
{_levels(6)}
SELECT [[x] FOR x IN p] AS pattern, count(*) AS frequency
FROM l6 SEMI JOIN f6 USING (p) GROUP BY p
"""


def _itemset_levels(max_items: int) -> str:
    parts = [
        """
l1 AS MATERIALIZED (SELECT entity_id, ws, [s] AS p, len(s) AS n, min(pos) AS e FROM sub GROUP BY ALL),
f1 AS MATERIALIZED (SELECT p FROM l1 GROUP BY p HAVING count(*) >= (SELECT t FROM threshold))"""
    ]
    for k in range(2, max_items + 1):
        parts.append(
            f"""
l{k} AS MATERIALIZED (
  SELECT l.entity_id, l.ws, list_append(l.p, s.s) AS p, l.n + len(s.s) AS n, min(s.pos) AS e
  FROM l{k - 1} l SEMI JOIN f{k - 1} f ON l.p = f.p
  JOIN sub s ON s.entity_id = l.entity_id AND s.ws = l.ws AND s.pos > l.e
  WHERE l.n + len(s.s) <= {max_items}
  GROUP BY ALL
),
f{k} AS MATERIALIZED (SELECT p FROM l{k} GROUP BY p HAVING count(*) >= (SELECT t FROM threshold))"""
        )
    return ",".join(parts)


# Itemset patterns of at most 3 items over the unfused daily sequences of all
# attribute items: a pattern itemset is contained in a step holding all of
# its items, so each step contributes its item subsets of 1 to 3 items.
MINED_PATTERNS_SQL = f"""
WITH {_CONTEXTS}, {_ALL_ITEMS},
numbered AS MATERIALIZED (
  SELECT entity_id, {_WINDOW} AS ws,
         row_number() OVER (PARTITION BY entity_id, {_WINDOW} ORDER BY time, context_id, items) AS pos, items
  FROM itemsets
),
threshold AS MATERIALIZED (SELECT ceil(count(DISTINCT (entity_id, ws)) * 0.05::DOUBLE) AS t FROM numbered),
u AS MATERIALIZED (SELECT DISTINCT entity_id, ws, pos, unnest(items) AS x FROM numbered),
sub AS MATERIALIZED (
  SELECT entity_id, ws, pos, [x] AS s FROM u
  UNION ALL
  SELECT a.entity_id, a.ws, a.pos, [a.x, b.x] FROM u a JOIN u b USING (entity_id, ws, pos) WHERE a.x < b.x
  UNION ALL
  SELECT a.entity_id, a.ws, a.pos, [a.x, b.x, c.x]
  FROM u a JOIN u b USING (entity_id, ws, pos) JOIN u c USING (entity_id, ws, pos) WHERE a.x < b.x AND b.x < c.x
),
{_itemset_levels(3)}
SELECT p AS pattern, count(*) AS frequency FROM (
  SELECT entity_id, ws, p FROM l1 SEMI JOIN f1 USING (p)
  UNION ALL SELECT entity_id, ws, p FROM l2 SEMI JOIN f2 USING (p)
  UNION ALL SELECT entity_id, ws, p FROM l3 SEMI JOIN f3 USING (p)
) GROUP BY p
"""


# The lowest support in 0.01, 0.02, ..., 0.50 at which the daily routine
# mining returns at most 500 routines. Mining once at 0.01 gives the exact
# frequency of every routine any higher grid support can keep.
TUNED_SUPPORT_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)}, {_routine_steps(support=0.01)}, {_levels(6)},
found AS (SELECT p, count(*) AS frequency FROM l6 SEMI JOIN f6 USING (p) GROUP BY p),
n AS (SELECT count(DISTINCT (entity_id, ws)) AS n FROM steps),
grid AS (SELECT round(i * 0.01, 2)::DOUBLE AS min_support FROM range(1, 51) r(i)),
counts AS (
  SELECT g.min_support, count(f.p) AS patterns
  FROM grid g CROSS JOIN n LEFT JOIN found f ON f.frequency >= ceil(n.n * g.min_support)
  GROUP BY g.min_support
)
SELECT min_support, patterns FROM counts WHERE patterns <= 500 ORDER BY min_support LIMIT 1
"""

_WEEK_US = 7 * DAY_US
_FIRST_ROUND = "TIMESTAMPTZ '2025-09-08 00:00:00+00'"
# Rounds of uploads end every week; the first one takes everything before its end.
_ROUND_END = f"""
CASE WHEN uploaded_at < {_FIRST_ROUND} THEN {_FIRST_ROUND}
     ELSE to_timestamp((epoch_us({_FIRST_ROUND}) + {_WEEK_US} * (1 + (epoch_us(uploaded_at) - epoch_us({_FIRST_ROUND})) // {_WEEK_US})) / 1000000) END
"""

# The round travels inside the context id, which comes first when steps are ordered.
REFRESHED_SEQUENCES_SQL = f"""
WITH contexts AS MATERIALIZED (
  SELECT {{'id': context_id, 'round_end': {_ROUND_END}}} AS context_id, {{'id': entity_id}} AS entity,
         coalesce(observed_at, {_ROUND_END}) AS time, location, situation
  FROM context_log WHERE entity_id IS NOT NULL
), {_routine_items(_ROOM_ACT)}, seqs AS (
  SELECT entity_id, {_WINDOW} AS window_start, list(items ORDER BY time, context_id, items) AS sequence,
         max(context_id.round_end) AS refreshed_at
  FROM itemsets GROUP BY ALL
)
SELECT entity_id, window_start, {_FUSE} AS sequence, refreshed_at FROM seqs
"""


def _gap_levels(n: int, gap_us: int) -> str:
    parts = ["""
m1 AS MATERIALIZED (SELECT entity_id, ws, [step] AS p, pos, t FROM moments),
k1 AS MATERIALIZED (SELECT p, count(DISTINCT (entity_id, ws)) AS frequency FROM m1 GROUP BY p HAVING frequency >= (SELECT need FROM least))"""]
    for k in range(2, n + 1):
        parts.append(f"""
m{k} AS MATERIALIZED (
  SELECT DISTINCT m.entity_id, m.ws, list_append(m.p, s.step) AS p, s.pos, s.t
  FROM m{k - 1} m SEMI JOIN k{k - 1} f ON m.p = f.p
  JOIN moments s ON s.entity_id = m.entity_id AND s.ws = m.ws AND s.pos > m.pos AND s.t - m.t <= {gap_us}
  WHERE NOT list_contains(m.p, s.step)
),
k{k} AS MATERIALIZED (SELECT p, count(DISTINCT (entity_id, ws)) AS frequency FROM m{k} GROUP BY p HAVING frequency >= (SELECT need FROM least))""")
    return ",".join(parts)


# Routines whose steps follow each other within an hour, support 0.005. A level keeps every place
# where a pattern can end, since a later one may be the one that the next step is close to.
GAP_LIMITED_ROUTINES_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)},
moments AS MATERIALIZED (
  SELECT entity_id, {_WINDOW} AS ws, epoch_us(time) AS t, array_to_string(items, ',') AS step,
         row_number() OVER (PARTITION BY entity_id, {_WINDOW} ORDER BY time, context_id, items) AS pos
  FROM itemsets
),
least AS MATERIALIZED (SELECT ceil(count(DISTINCT (entity_id, ws)) * 0.005::DOUBLE) AS need FROM moments),
{_gap_levels(6, 3_600_000_000)}
SELECT [[x] FOR x IN p] AS pattern, frequency FROM k6
"""

_RULE_COUNTS = " UNION ALL ".join(f"SELECT p, count(*) AS n FROM l{k} SEMI JOIN f{k} USING (p) GROUP BY p" for k in range(1, 5))

ROUTINE_RULES_SQL = f"""
WITH {_CONTEXTS}, {_routine_items(_ROOM_ACT)}, {_routine_steps()}, {_levels(4, repeats=True)},
counts AS MATERIALIZED ({_RULE_COUNTS}),
days AS (SELECT count(DISTINCT (entity_id, ws)) AS n FROM steps)
SELECT a.p AS antecedent, c.p[1] AS consequent, r.n AS frequency, r.n / a.n AS confidence,
       (r.n / a.n) / (c.n / (SELECT n FROM days)) AS lift
FROM counts r JOIN counts a ON a.p = r.p[:-2] JOIN counts c ON c.p = r.p[-1:]
WHERE len(r.p) > 1 AND r.n / a.n >= 0.5
"""

ATTRIBUTE_INTERVALS_SQL = """
WITH entries AS (
  SELECT entity_id, observed_at, context_id, 'location.' AS kind, unnest(map_entries(location)) AS e FROM context_log
  UNION ALL
  SELECT entity_id, observed_at, context_id, 'situation.', unnest(map_entries(situation)) FROM context_log
),
readings AS (
  SELECT entity_id, kind || e.key AS attribute, observed_at AS time, e.value AS value
  FROM entries WHERE entity_id IS NOT NULL AND observed_at IS NOT NULL AND e.value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id, attribute, observed_at ORDER BY context_id DESC NULLS LAST, e.value DESC) = 1
),
marked AS (
  SELECT *, coalesce(lag(value) OVER w <> value, TRUE) AS changed FROM readings
  WINDOW w AS (PARTITION BY entity_id, attribute ORDER BY time)
),
runs AS (SELECT *, sum(changed::INT) OVER (PARTITION BY entity_id, attribute ORDER BY time) AS run FROM marked)
SELECT entity_id, attribute, any_value(value) AS value, min(time) AS valid_from,
       lead(min(time)) OVER (PARTITION BY entity_id, attribute ORDER BY run) AS valid_to, max(time) AS last_seen
FROM runs GROUP BY entity_id, attribute, run
"""
