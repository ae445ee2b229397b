"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a complete query over the warehouse tables registered as
views under their table names (price_rows, price_facts, item_lookup, ...).
The tests run them with DuckDB and compare the rows with the Spark jobs; the
SQL spells the rules out row by row (window functions, plain aggregates) so
it is an independent statement of the result, not a copy of the Spark plan.
"""

from __future__ import annotations

# Characters trimmed from both ends of text fields.
_BLANKS = "(' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))"


def _trim(x: str) -> str:
    return f"trim({x}, {_BLANKS})"


def _int(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?(0|[1-9][0-9]*)') THEN TRY_CAST({t} AS BIGINT) END)"


def _opt(x: str, n: int) -> str:
    return f"NULLIF(rtrim(left(NULLIF({_trim(x)}, ''), {n}), {_BLANKS}), '')"


ITEMS_CTE = f"""
items_parsed AS (
  SELECT file_id, line_no, {_int('item_code')} AS code, NULLIF({_trim('item')}, '') AS name,
         {_opt('unit', 50)} AS unit, {_opt('item_group', 100)} AS item_group,
         {_opt('item_category', 100)} AS item_category
  FROM item_lookup),
items_checked AS (
  SELECT *, COALESCE(code IS NOT NULL AND code > 0 AND name IS NOT NULL, false) AS valid
  FROM items_parsed),
items AS (
  SELECT code AS item_code, rtrim(left(name, 255), {_BLANKS}) AS item, unit, item_group, item_category
  FROM items_checked WHERE valid
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC, file_id DESC) = 1)"""

PREMISES_CTE = f"""
premises_parsed AS (
  SELECT file_id, line_no, {_int('premise_code')} AS code, NULLIF({_trim('premise')}, '') AS name,
         {_opt('address', 1000)} AS address, {_opt('premise_type', 100)} AS premise_type,
         {_opt('state', 100)} AS state, {_opt('district', 100)} AS district
  FROM premise_lookup),
premises_checked AS (
  SELECT *, COALESCE(code IS NOT NULL AND code > 0 AND name IS NOT NULL, false) AS valid
  FROM premises_parsed),
premises AS (
  SELECT code AS premise_code, rtrim(left(name, 255), {_BLANKS}) AS premise, address,
         premise_type, state, district
  FROM premises_checked WHERE valid
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC, file_id DESC) = 1)"""

# Rollup over a fact relation named `facts_in`.
ROLLUP_CTE = """
rollup_groups AS (
  SELECT f.date, f.item_code, p.state, min(f.price) AS min_price, max(f.price) AS max_price,
         sum(CAST(f.price * 100 AS HUGEINT)) AS cents, count(*) AS n
  FROM facts_in f JOIN premises p ON f.premise_code = p.premise_code
  WHERE p.state IS NOT NULL
  GROUP BY f.date, f.item_code, p.state),
rollup AS (
  SELECT date, item_code, state, min_price, max_price,
         CAST(CAST((cents * 200 + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4))
              AS DECIMAL(10,4)) AS avg_price,
         CAST(n AS BIGINT) AS sample_count, strftime(date, '%Y-%m') AS period
  FROM rollup_groups),
last_day AS (SELECT max(date) AS d FROM rollup)"""

FACTS_AS_STORED = "facts_in AS (SELECT * FROM price_facts)"

_BASE = f"WITH {ITEMS_CTE},{PREMISES_CTE},\n{FACTS_AS_STORED},{ROLLUP_CTE}"


def _weighted(avg: str = "avg_price", n: str = "sample_count") -> str:
    w = f"sum(CAST({avg} * 10000 AS HUGEINT) * {n})"
    s = f"sum({n})"
    return f"(CAST((2 * {w} + {s}) // (2 * {s}) AS DOUBLE) / 10000)"


DAILY_ROLLUP_SQL = _BASE + "\nSELECT * FROM rollup"

LATEST_PRICES_SQL = _BASE + f"""
SELECT r.item_code, i.item, i.unit, i.item_category, {_weighted('r.avg_price', 'r.sample_count')} AS avg_price,
       min(r.min_price) AS min_price, max(r.max_price) AS max_price,
       CAST(sum(r.sample_count) AS BIGINT) AS sample_count
FROM rollup r JOIN items i ON r.item_code = i.item_code
WHERE r.date = (SELECT d FROM last_day)
GROUP BY r.item_code, i.item, i.unit, i.item_category"""

LATEST_PRICES_BY_STATE_SQL = _BASE + """
SELECT r.state, r.item_code, i.item, i.unit, i.item_category, CAST(r.avg_price AS DOUBLE) AS avg_price,
       r.min_price, r.max_price, r.sample_count
FROM rollup r JOIN items i ON r.item_code = i.item_code
WHERE r.date = (SELECT d FROM last_day)"""

SEARCH_ITEMS_SQL = f"""WITH latest AS ({LATEST_PRICES_SQL})
SELECT * FROM latest WHERE item ILIKE '%ka%'"""

BROWSE_PAGES_SQL = f"""WITH latest AS ({LATEST_PRICES_SQL}),
ordered AS (SELECT item_code, item, row_number() OVER (ORDER BY item COLLATE "C", item_code) AS position,
                   count(*) OVER () AS total FROM latest)
SELECT item_code, item, CAST(ceil(position / 24.0) AS INTEGER) AS page, CAST(position AS BIGINT) AS position,
       CAST(total AS BIGINT) AS total FROM ordered"""

PRICE_SERIES_SQL = _BASE + f"""
SELECT item_code, date, {_weighted()} AS avg_price, min(min_price) AS min_price, max(max_price) AS max_price,
       CAST(sum(sample_count) AS BIGINT) AS sample_count
FROM rollup
WHERE date BETWEEN (SELECT d FROM last_day) - INTERVAL 90 DAY AND (SELECT d FROM last_day)
GROUP BY item_code, date"""

PRICE_SERIES_BY_STATE_SQL = _BASE + """
SELECT item_code, state, date, CAST(avg_price AS DOUBLE) AS avg_price, min_price, max_price, sample_count
FROM rollup
WHERE date BETWEEN (SELECT d FROM last_day) - INTERVAL 90 DAY AND (SELECT d FROM last_day)"""

NATIONAL_DAILY_AVERAGE_SQL = _BASE + f"""
SELECT item_code, date, {_weighted()} AS national_avg, CAST(sum(sample_count) AS BIGINT) AS samples,
       CAST(count(*) AS BIGINT) AS states
FROM rollup GROUP BY item_code, date"""

OBSERVED_PRICES_ALL_SCOPES_SQL = _BASE + f"""
SELECT item_code, state AS scope, CAST(avg_price AS DOUBLE) AS price
FROM rollup WHERE date = (SELECT d FROM last_day)
UNION ALL
SELECT item_code, NULL AS scope, {_weighted()} AS price
FROM rollup WHERE date = (SELECT d FROM last_day)
GROUP BY item_code HAVING sum(sample_count) > 0"""

STATE_BREAKDOWN_SQL = _BASE + """
SELECT r.item_code, r.state, r.avg_price, r.min_price, r.max_price, r.sample_count,
       CAST(1 + (SELECT count(*) FROM rollup o WHERE o.date = r.date AND o.item_code = r.item_code
                 AND o.avg_price < r.avg_price) AS INTEGER) AS rank
FROM rollup r WHERE r.date = (SELECT d FROM last_day)"""

STATE_BAR_WIDTHS_SQL = _BASE + """,
day AS (SELECT item_code, state, CAST(avg_price * 10000 AS HUGEINT) AS a,
               max(CAST(avg_price * 10000 AS HUGEINT)) OVER (PARTITION BY item_code) AS top
        FROM rollup WHERE date = (SELECT d FROM last_day)),
scaled AS (SELECT item_code, state, a, CASE WHEN top = 0 THEN 10000 ELSE top END AS m FROM day)
SELECT item_code, state, CAST(greatest(3, (2 * a * 100 + m) // (2 * m)) AS INTEGER) AS width FROM scaled"""

CHEAPEST_PREMISES_SQL = _BASE + """
SELECT f.item_code, CAST(row_number() OVER (PARTITION BY f.item_code ORDER BY f.price, f.premise_code) AS INTEGER)
         AS rank, f.premise_code, f.price, p.premise, p.premise_type, p.district, p.state
FROM price_facts f JOIN premises p ON f.premise_code = p.premise_code
WHERE f.date = (SELECT d FROM last_day)
QUALIFY rank <= 10"""

CHEAPEST_PREMISES_BY_STATE_SQL = _BASE + """
SELECT f.item_code, p.state,
       CAST(row_number() OVER (PARTITION BY f.item_code, p.state ORDER BY f.price, f.premise_code) AS INTEGER)
         AS rank, f.premise_code, f.price, p.premise, p.premise_type, p.district
FROM price_facts f JOIN premises p ON f.premise_code = p.premise_code
WHERE f.date = (SELECT d FROM last_day) AND p.state IS NOT NULL
QUALIFY rank <= 10"""

COVERAGE_SUMMARY_SQL = _BASE + """
SELECT CAST(COALESCE((SELECT sum(sample_count) FROM rollup), 0) AS BIGINT) AS observations,
       (SELECT CAST(count(*) AS BIGINT) FROM items) AS items,
       (SELECT CAST(count(*) AS BIGINT) FROM premises) AS premises,
       (SELECT d FROM last_day) AS latest_date"""

STATE_LIST_SQL = f"WITH {PREMISES_CTE}\nSELECT DISTINCT state FROM premises WHERE state IS NOT NULL"

CATEGORY_LIST_SQL = (
    f"WITH {ITEMS_CTE}\nSELECT DISTINCT item_category FROM items WHERE item_category IS NOT NULL"
)

INGEST_ITEM_LOOKUP_SQL = f"WITH {ITEMS_CTE}\nSELECT * FROM items"

INGEST_PREMISE_LOOKUP_SQL = f"WITH {PREMISES_CTE}\nSELECT * FROM premises"

LOOKUP_TRIAGE_COUNTS_SQL = f"""WITH {ITEMS_CTE},{PREMISES_CTE}
SELECT 'lookup_item' AS dataset, file_id, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS rows_upserted,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS rows_quarantined,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS rows_malformed
FROM items_checked GROUP BY file_id
UNION ALL
SELECT 'lookup_premise', file_id, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE valid) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT)
FROM premises_checked GROUP BY file_id"""

_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

CLASSIFIED_CTE = f"""
lines AS (SELECT DISTINCT ON (file_id, line_no) * FROM price_rows),
parsed AS (
  SELECT file_id, line_no, date AS raw_date, premise_code AS raw_premise_code,
         item_code AS raw_item_code, price AS raw_price,
         CASE WHEN regexp_full_match({_trim('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime({_trim('date')}, '%Y-%m-%d') AS DATE) END AS p_date,
         {_int('premise_code')} AS p_premise,
         {_int('item_code')} AS p_item,
         CASE WHEN regexp_full_match({_trim('price')}, {_DEC})
              THEN TRY_CAST({_trim('price')} AS DECIMAL(38,18)) END AS p_num
  FROM lines),
checked AS (
  SELECT *, p_date IS NOT NULL AND p_premise IS NOT NULL AND p_item IS NOT NULL AND p_num IS NOT NULL
            AND p_num > 0 AND p_num <= 999999.99 AS wf
  FROM parsed),
classified AS (
  SELECT c.file_id, c.line_no,
         CASE WHEN NOT c.wf THEN 'malformed'
              WHEN i.item_code IS NULL OR p.premise_code IS NULL THEN 'orphaned'
              ELSE 'accepted' END AS status,
         CASE WHEN c.wf THEN c.p_date END AS date,
         CASE WHEN c.wf THEN c.p_premise END AS premise_code,
         CASE WHEN c.wf THEN c.p_item END AS item_code,
         CASE WHEN c.wf THEN CAST(round(c.p_num, 2) AS DECIMAL(8,2)) END AS price,
         c.wf AND i.item_code IS NULL AS unknown_item,
         c.wf AND p.premise_code IS NULL AS unknown_premise,
         raw_date, raw_premise_code, raw_item_code, raw_price
  FROM checked c
  LEFT JOIN items i ON c.wf AND c.p_item = i.item_code
  LEFT JOIN premises p ON c.wf AND c.p_premise = p.premise_code)"""

_TRIAGE_BASE = f"WITH {ITEMS_CTE},{PREMISES_CTE},{CLASSIFIED_CTE}"

CLASSIFY_PRICE_ROWS_SQL = _TRIAGE_BASE + """
SELECT file_id, line_no, status, date, premise_code, item_code, price, unknown_item, unknown_premise
FROM classified"""

QUARANTINE_PRICE_ROWS_SQL = _TRIAGE_BASE + """
SELECT file_id, line_no, raw_date AS date, raw_premise_code AS premise_code, raw_item_code AS item_code,
       raw_price AS price,
       CASE WHEN status = 'malformed' THEN 'malformed'
            WHEN unknown_item AND unknown_premise THEN 'unknown_item_premise'
            WHEN unknown_item THEN 'unknown_item' ELSE 'unknown_premise' END AS reason
FROM classified WHERE status <> 'accepted'"""

TRIAGE_COUNTS_SQL = _TRIAGE_BASE + """,
counts AS (
  SELECT c.file_id, any_value(s.period) AS period, count(*) AS r,
         count(*) FILTER (WHERE status = 'accepted') AS u,
         count(*) FILTER (WHERE status = 'malformed') AS m,
         count(*) FILTER (WHERE status = 'orphaned') AS o,
         count(*) FILTER (WHERE status = 'accepted' AND strftime(c.date, '%Y-%m') <> s.period) AS oop
  FROM classified c LEFT JOIN staged_files s ON c.file_id = s.file_id
  GROUP BY c.file_id)
SELECT file_id, period, CAST(r AS BIGINT) AS rows_read, CAST(u AS BIGINT) AS rows_upserted,
       CAST(m + o AS BIGINT) AS rows_quarantined, CAST(m AS BIGINT) AS rows_malformed,
       CAST(o AS BIGINT) AS rows_orphaned,
       CASE WHEN r > 0 THEN CAST((2 * (m + o) * 1000000 + r) // (2 * r) AS DOUBLE) / 10000 ELSE 0.0 END
         AS quarantine_rate,
       CAST(oop AS BIGINT) AS rows_out_of_period
FROM counts"""

UNKNOWN_CODES_SQL = _TRIAGE_BASE + """,
files AS (SELECT DISTINCT file_id FROM classified),
ui AS (SELECT file_id, list_sort(list(DISTINCT item_code))[1:200] AS items
       FROM classified WHERE unknown_item GROUP BY file_id),
up AS (SELECT file_id, list_sort(list(DISTINCT premise_code))[1:200] AS premises
       FROM classified WHERE unknown_premise GROUP BY file_id)
SELECT f.file_id, ui.items, up.premises
FROM files f LEFT JOIN ui ON f.file_id = ui.file_id LEFT JOIN up ON f.file_id = up.file_id"""

PLAN_SOURCE_FILES_SQL = """
SELECT s.file_id, s.dataset, s.file_name, s.period,
       CASE WHEN s.size_bytes = 0 THEN 'error'
            WHEN EXISTS (SELECT 1 FROM ingest_runs r
                         WHERE r.status = 'completed' AND r.dataset = s.dataset
                           AND r.source_checksum = s.sha256
                           AND (s.dataset <> 'prices' OR r.period = s.period)) THEN 'skip'
            ELSE 'ingest' END AS action
FROM staged_files s"""

_WINNERS_CTE = """,
accepted AS (SELECT c.*, s.staged_at FROM classified c LEFT JOIN staged_files s ON c.file_id = s.file_id
             WHERE c.status = 'accepted'),
winners AS (
  SELECT date, premise_code, item_code, price FROM accepted
  QUALIFY row_number() OVER (PARTITION BY date, premise_code, item_code
                             ORDER BY staged_at DESC, file_id DESC, line_no DESC) = 1)"""

INGEST_MONTHLY_PRICES_SQL = _TRIAGE_BASE + _WINNERS_CTE + """
SELECT date, premise_code, item_code, price, strftime(date, '%Y-%m') AS period FROM winners
UNION ALL
SELECT f.date, f.premise_code, f.item_code, f.price, strftime(f.date, '%Y-%m') AS period
FROM price_facts f
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.date = f.date AND w.premise_code = f.premise_code
                  AND w.item_code = f.item_code)"""

PRICE_REVISIONS_SQL = _TRIAGE_BASE + _WINNERS_CTE + """
SELECT f.date, f.premise_code, f.item_code, f.price AS old_price, w.price AS new_price
FROM price_facts f JOIN winners w
  ON w.date = f.date AND w.premise_code = f.premise_code AND w.item_code = f.item_code
WHERE f.price <> w.price"""

_WATCH_BASE = _BASE + """,
watch AS (SELECT *, CASE WHEN state = '' THEN NULL ELSE state END AS scope FROM watch_rules),
day_rows AS (SELECT * FROM rollup WHERE date = (SELECT d FROM last_day)),
observed AS (
  SELECT item_code, state AS scope, sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count) AS w,
         sum(sample_count) AS s FROM day_rows GROUP BY item_code, state
  UNION ALL
  SELECT item_code, NULL, sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count), sum(sample_count)
  FROM day_rows GROUP BY item_code HAVING sum(sample_count) > 0),
assessed AS (
  SELECT w.*, o.w AS wu, o.s AS su, o.s IS NOT NULL AS has_data,
         CASE WHEN o.s IS NOT NULL THEN (2 * o.w + o.s) // (2 * o.s) END AS pu,
         COALESCE(o.s IS NOT NULL AND (
           (w.direction = 'below' AND o.w <= CAST(w.threshold_price * 10000 AS HUGEINT) * o.s) OR
           (w.direction = 'above' AND o.w >= CAST(w.threshold_price * 10000 AS HUGEINT) * o.s)), false)
           AS breached
  FROM watch w LEFT JOIN observed o ON w.item_code = o.item_code AND w.scope IS NOT DISTINCT FROM o.scope),
created AS (
  SELECT j.watch_id, (SELECT d FROM last_day) AS observed_on,
         CAST(CAST(j.pu AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS observed_price,
         j.threshold_price
  FROM assessed j
  WHERE j.breached AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.watch_id = j.watch_id
                                   AND a.observed_on = (SELECT d FROM last_day)))"""

EVALUATE_WATCHES_SQL = _WATCH_BASE + "\nSELECT * FROM created"

WATCH_EVALUATION_COUNTS_SQL = _WATCH_BASE + """
SELECT (SELECT d FROM last_day) AS observed_on,
       (SELECT CAST(count(*) AS BIGINT) FROM assessed) AS evaluated,
       (SELECT CAST(count(*) AS BIGINT) FROM assessed WHERE NOT has_data) AS without_data,
       (SELECT CAST(count(*) AS BIGINT) FROM assessed WHERE breached) AS breached,
       (SELECT CAST(count(*) AS BIGINT) FROM created) AS notified,
       CAST(greatest(0, (SELECT count(*) FROM assessed WHERE breached) - (SELECT count(*) FROM created))
            AS BIGINT) AS already_notified"""

WATCHLIST_VIEW_SQL = _WATCH_BASE + """
SELECT j.watch_id, j.user_id, j.item_code, i.item, COALESCE(j.scope, 'Malaysia') AS location,
       j.threshold_price, j.direction, CAST(j.pu AS DOUBLE) / 10000 AS observed, j.breached,
       CAST(abs(j.pu - CAST(j.threshold_price * 10000 AS HUGEINT)) AS DOUBLE) / 10000 AS distance
FROM assessed j LEFT JOIN items i ON j.item_code = i.item_code"""

LOAD_WATCH_RULES_SQL = f"""WITH {ITEMS_CTE},
w AS (SELECT r.*, CASE WHEN r.state = '' THEN NULL ELSE r.state END AS scope,
             CASE WHEN i.item_code IS NULL THEN 'unknown_item'
                  WHEN r.threshold_price <= 0 THEN 'bad_threshold'
                  WHEN r.direction NOT IN ('below', 'above') THEN 'bad_direction' END AS r0
      FROM watch_rules r LEFT JOIN items i ON r.item_code = i.item_code)
SELECT a.watch_id, a.user_id, a.item_code, a.scope,
       reason IS NULL AS valid, reason
FROM (SELECT w.*, CASE WHEN r0 IS NOT NULL THEN r0
                       WHEN EXISTS (SELECT 1 FROM w v WHERE v.r0 IS NULL AND v.user_id = w.user_id
                                    AND v.item_code = w.item_code AND v.scope IS NOT DISTINCT FROM w.scope
                                    AND v.watch_id < w.watch_id) THEN 'duplicate' END AS reason
      FROM w) a"""

WATCH_LABELS_SQL = """
SELECT watch_id,
       CASE direction WHEN 'below' THEN 'drops to or below' WHEN 'above' THEN 'rises to or above' END
         AS direction_label,
       CASE WHEN state IS NULL OR state = '' THEN 'Malaysia' ELSE state END AS location,
       (state IS NULL OR state = '') AS national
FROM watch_rules"""

USER_ALERT_HISTORY_SQL = """
SELECT w.user_id, a.watch_id, a.observed_on, w.item_code,
       CASE WHEN w.state = '' THEN NULL ELSE w.state END AS state,
       a.observed_price, a.threshold_price, a.notified_at IS NOT NULL AS notified
FROM alert_log a JOIN watch_rules w ON a.watch_id = w.watch_id"""

CASCADE_DELETE_ACCOUNTS_SQL = """
WITH u AS (SELECT user_id FROM accounts WHERE email_verified_at IS NULL)
SELECT u.user_id,
       (SELECT CAST(count(*) AS BIGINT) FROM watch_rules w WHERE w.user_id = u.user_id) AS watches_removed,
       (SELECT CAST(count(*) AS BIGINT) FROM alert_log a JOIN watch_rules w ON a.watch_id = w.watch_id
        WHERE w.user_id = u.user_id) AS alerts_removed
FROM u"""

PRUNE_OBSERVATIONS_SQL = """
SELECT * FROM price_facts
WHERE date >= (SELECT max(date) FROM price_facts) - INTERVAL 70 DAY"""

PRUNE_DRY_RUN_SQL = """
WITH l AS (SELECT max(date) AS d FROM price_facts)
SELECT (SELECT d FROM l) AS latest_date, 70 AS keep_days,
       CAST((SELECT d FROM l) - INTERVAL 70 DAY AS DATE) AS cutoff,
       (SELECT CAST(count(*) AS BIGINT) FROM price_facts WHERE date < (SELECT d FROM l) - INTERVAL 70 DAY)
         AS rows_to_delete,
       (SELECT CAST(count(*) AS BIGINT) FROM price_facts WHERE date >= (SELECT d FROM l) - INTERVAL 70 DAY)
         AS rows_remaining"""

RUN_METRICS_SQL = """
SELECT run_id,
       CASE WHEN rows_read > 0
            THEN CAST((2 * CAST(rows_quarantined AS HUGEINT) * 1000000 + rows_read) // (2 * rows_read) AS DOUBLE)
                 / 10000 ELSE 0.0 END AS quarantine_rate,
       CAST(greatest(0, rows_quarantined - rows_malformed) AS BIGINT) AS orphaned,
       CASE WHEN duration_ms > 0 THEN rows_read / (duration_ms / 1000) END AS throughput,
       status IN ('completed', 'skipped') AS succeeded,
       CASE WHEN duration_ms IS NULL THEN '—'
            WHEN duration_ms < 1000 THEN CAST(duration_ms AS VARCHAR) || ' ms'
            ELSE format('{:,.1f}', CAST((duration_ms + 50) // 100 AS DECIMAL(38,0)) / 10) || ' s' END
         AS duration_text,
       CASE WHEN peak_memory_bytes IS NULL THEN '—'
            ELSE format('{:,.1f}',
                 CAST((2 * CAST(peak_memory_bytes AS HUGEINT) * 10 + 1048576) // (2 * 1048576) AS DECIMAL(38,0)) / 10)
                 || ' MB' END AS memory_text
FROM ingest_runs"""

RECENT_RUN_TOTALS_SQL = """
WITH r AS (SELECT * FROM ingest_runs ORDER BY run_id DESC LIMIT 25)
SELECT CAST(count(*) AS BIGINT) AS runs, CAST(COALESCE(sum(rows_read), 0) AS BIGINT) AS rows_read,
       CAST(COALESCE(sum(rows_upserted), 0) AS BIGINT) AS rows_upserted,
       CAST(COALESCE(sum(rows_quarantined), 0) AS BIGINT) AS rows_quarantined,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed
FROM r"""

UNRESOLVED_CODES_SQL = f"""WITH {ITEMS_CTE},
codes AS (SELECT DISTINCT run_id, unnest(unknown_codes.items) AS item_code FROM ingest_runs
          WHERE unknown_codes IS NOT NULL AND unknown_codes.items IS NOT NULL),
per AS (SELECT item_code, CAST(count(DISTINCT run_id) AS BIGINT) AS runs FROM codes
        WHERE item_code IS NOT NULL GROUP BY item_code)
SELECT p.item_code, p.runs, i.item IS NOT NULL AS resolved, i.item
FROM per p LEFT JOIN items i ON p.item_code = i.item_code"""

SERIES_CHANGE_SQL = _BASE + f""",
w AS (SELECT * FROM rollup
      WHERE date BETWEEN (SELECT d FROM last_day) - INTERVAL 90 DAY AND (SELECT d FROM last_day)),
national AS (SELECT item_code, NULL AS scope, date,
                    (2 * sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count) + sum(sample_count))
                      // (2 * sum(sample_count)) AS v
             FROM w GROUP BY item_code, date),
states AS (SELECT item_code, state AS scope, date, CAST(avg_price * 10000 AS HUGEINT) AS v FROM w),
s AS (SELECT * FROM national UNION ALL SELECT * FROM states),
stats AS (SELECT item_code, scope, count(*) AS points, arg_min(v, date) AS f, arg_max(v, date) AS l,
                 max(date) AS last_date
          FROM s GROUP BY item_code, scope HAVING count(*) >= 2)
SELECT item_code, scope, CAST(points AS INTEGER) AS points, CAST(f AS DOUBLE) / 10000 AS first_value,
       CAST(l AS DOUBLE) / 10000 AS last_value, last_date,
       CASE WHEN f = 0 THEN 0.0
            ELSE sign(l - f) * CAST((2 * abs(l - f) * 10000 + f) // (2 * f) AS DOUBLE) / 100 END AS change_pct
FROM stats"""

DISPLAY_NAMES_SQL = f"""WITH {ITEMS_CTE},{PREMISES_CTE}
SELECT 'item' AS kind, item_code AS code,
       array_to_string(list_transform(regexp_extract_all(lower(item), '[^ \\-/()]+|[ \\-/()]'),
                                      lambda x: upper(left(x, 1)) || substr(x, 2)), '') AS display
FROM items
UNION ALL
SELECT 'premise', premise_code,
       array_to_string(list_transform(regexp_extract_all(lower(premise), '[^ \\-/()]+|[ \\-/()]'),
                                      lambda x: upper(left(x, 1)) || substr(x, 2)), '')
FROM premises"""

MONTHLY_STORAGE_SUMMARY_SQL = _BASE + """,
f AS (SELECT period, count(*) AS fact_rows, count(DISTINCT item_code) AS items,
             count(DISTINCT premise_code) AS premises FROM price_facts GROUP BY period),
r AS (SELECT period, count(*) AS rollup_rows FROM rollup GROUP BY period)
SELECT COALESCE(f.period, r.period) AS period, CAST(COALESCE(fact_rows, 0) AS BIGINT) AS fact_rows,
       CAST(COALESCE(rollup_rows, 0) AS BIGINT) AS rollup_rows,
       CASE WHEN COALESCE(rollup_rows, 0) > 0
            THEN CAST((2 * COALESCE(fact_rows, 0) * 100 + rollup_rows) // (2 * rollup_rows) AS DOUBLE) / 100 END
         AS reduction,
       CAST(COALESCE(items, 0) AS BIGINT) AS items, CAST(COALESCE(premises, 0) AS BIGINT) AS premises
FROM f FULL JOIN r ON f.period = r.period"""

_SERIES_CTE = _BASE + """,
w90 AS (SELECT * FROM rollup
        WHERE date BETWEEN (SELECT d FROM last_day) - INTERVAL 90 DAY AND (SELECT d FROM last_day)),
nat AS (SELECT item_code, date,
               (2 * sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count) + sum(sample_count))
                 // (2 * sum(sample_count)) AS v4,
               min(min_price) AS min_price, max(max_price) AS max_price, sum(sample_count) AS n
        FROM w90 GROUP BY item_code, date),
framed AS (SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY date) - 1 AS i,
                  count(*) OVER (PARTITION BY item_code) - 1 AS L,
                  min(v4) OVER (PARTITION BY item_code) AS lo4, max(v4) OVER (PARTITION BY item_code) AS hi4
           FROM nat),
bounds AS (SELECT *, CASE WHEN hi4 = lo4 THEN lo4 * 20 - greatest(100000, abs(hi4)) ELSE lo4 * 20 END AS lo,
                     CASE WHEN hi4 = lo4 THEN hi4 * 20 + greatest(100000, abs(hi4)) ELSE hi4 * 20 END AS hi
           FROM framed WHERE L >= 1)"""

SERIES_CHART_POINTS_SQL = _SERIES_CTE + """
SELECT item_code, date,
       CAST((2 * (3200 * L + 69600 * i) + L) // (2 * L) AS DOUBLE) / 100 AS x,
       CAST((2 * (3200 * (hi - lo) + 17600 * (hi - v4 * 20)) + (hi - lo)) // (2 * (hi - lo)) AS DOUBLE) / 100 AS y,
       CAST(v4 AS DOUBLE) / 10000 AS value
FROM bounds"""

SERIES_GRIDLINES_SQL = _SERIES_CTE + """,
per_item AS (SELECT DISTINCT item_code, lo, hi FROM bounds),
lines AS (SELECT item_code, lo, hi, unnest([0, 1, 2, 3]) AS line FROM per_item)
SELECT item_code, CAST(line AS INTEGER) AS line,
       CAST((2 * (9600 + line * 17600) + 3) // 6 AS DOUBLE) / 100 AS y,
       sign(3 * hi - line * (hi - lo))
         * CAST((2 * abs(3 * hi - line * (hi - lo)) + 6000) // 12000 AS DOUBLE) / 100 AS value
FROM lines"""

SERIES_TOOLTIPS_SQL = _SERIES_CTE + """
SELECT item_code, date, strftime(date, '%a, %-d %b %Y') AS date_label,
       'RM ' || format('{:,.2f}', CAST((v4 + 50) // 100 AS DECIMAL(38,0)) / 100) AS price_label,
       'RM ' || format('{:,.2f}', min_price) || ' – RM ' || format('{:,.2f}', max_price) AS range_label,
       CASE WHEN n = 1 THEN '1 premise' ELSE format('{:,d}', CAST(n AS BIGINT)) || ' premises' END AS samples_label
FROM framed WHERE L >= 1"""

_OBSERVED_DAY = """,
day_rows AS (SELECT * FROM rollup WHERE date = (SELECT d FROM last_day)),
obs AS (
  SELECT item_code, state AS scope, CAST(avg_price * 10000 AS HUGEINT) AS p4 FROM day_rows
  UNION ALL
  SELECT item_code, NULL, (2 * sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count) + sum(sample_count))
                          // (2 * sum(sample_count))
  FROM day_rows GROUP BY item_code HAVING sum(sample_count) > 0)"""

SUGGESTED_THRESHOLD_SQL = _BASE + _OBSERVED_DAY + """,
nat AS (SELECT item_code, p4 FROM obs WHERE scope IS NULL),
states AS (SELECT DISTINCT state FROM premises WHERE state IS NOT NULL),
scoped AS (
  SELECT n.item_code, s.state AS scope, COALESCE(o.p4, n.p4) AS r, o.p4 IS NULL AS used_national
  FROM nat n CROSS JOIN states s
  LEFT JOIN obs o ON o.item_code = n.item_code AND o.scope = s.state
  UNION ALL
  SELECT item_code, NULL, p4, true FROM nat)
SELECT item_code, scope, CAST(r AS DOUBLE) / 10000 AS reference, used_national,
       CAST((2 * r * 95 + 10000) // 20000 AS DOUBLE) / 100 AS suggested
FROM scoped"""

ITEM_DETAIL_SUMMARY_SQL = f"""WITH latest AS ({LATEST_PRICES_SQL}),
change AS (SELECT item_code, change_pct FROM ({SERIES_CHANGE_SQL}) WHERE scope IS NULL),
cheap AS (SELECT item_code, premise_code AS cheapest_premise_code, price AS cheapest_price
          FROM ({CHEAPEST_PREMISES_SQL}) WHERE rank = 1),
states AS (SELECT item_code, count(*) AS states FROM ({LATEST_PRICES_BY_STATE_SQL}) GROUP BY item_code),
sug AS (SELECT item_code, suggested FROM ({SUGGESTED_THRESHOLD_SQL}) WHERE scope IS NULL)
SELECT l.item_code, l.item, l.avg_price AS national_avg, c.change_pct, ch.cheapest_premise_code,
       ch.cheapest_price, CAST(COALESCE(s.states, 0) AS BIGINT) AS states, g.suggested
FROM latest l LEFT JOIN change c ON l.item_code = c.item_code
LEFT JOIN cheap ch ON l.item_code = ch.item_code
LEFT JOIN states s ON l.item_code = s.item_code
LEFT JOIN sug g ON l.item_code = g.item_code"""

OUT_OF_PERIOD_ROWS_SQL = _TRIAGE_BASE + """,
acc AS (SELECT c.file_id, c.date, s.period FROM classified c JOIN staged_files s ON c.file_id = s.file_id
        WHERE c.status = 'accepted'),
top AS (SELECT greatest((SELECT max(date) FROM price_facts),
                        (SELECT max(date) FROM classified WHERE status = 'accepted')) AS d)
SELECT file_id, date, CAST(count(*) AS BIGINT) AS lines,
       date < (SELECT d FROM top) - INTERVAL 70 DAY AS before_retention
FROM acc WHERE strftime(date, '%Y-%m') <> period GROUP BY file_id, date"""

EVALUATE_WATCHES_ALL_DAYS_SQL = _BASE + """,
watch AS (SELECT *, CASE WHEN state = '' THEN NULL ELSE state END AS scope FROM watch_rules),
observed AS (
  SELECT date, item_code, state AS scope, sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count) AS w,
         sum(sample_count) AS s FROM rollup GROUP BY date, item_code, state
  UNION ALL
  SELECT date, item_code, NULL, sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count), sum(sample_count)
  FROM rollup GROUP BY date, item_code HAVING sum(sample_count) > 0)
SELECT w.watch_id, o.date AS observed_on,
       CAST(CAST((2 * o.w + o.s) // (2 * o.s) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4))
         AS observed_price,
       w.threshold_price
FROM watch w JOIN observed o ON w.item_code = o.item_code AND w.scope IS NOT DISTINCT FROM o.scope
WHERE ((w.direction = 'below' AND o.w <= CAST(w.threshold_price * 10000 AS HUGEINT) * o.s)
    OR (w.direction = 'above' AND o.w >= CAST(w.threshold_price * 10000 AS HUGEINT) * o.s))
  AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.watch_id = w.watch_id AND a.observed_on = o.date)"""

STAMP_WATCH_NOTIFICATIONS_SQL = _WATCH_BASE + """
SELECT w.watch_id,
       CASE WHEN c.watch_id IS NOT NULL THEN TIMESTAMP '2026-08-01 07:15:00' ELSE CAST(w.last_notified_at AS TIMESTAMP) END
         AS last_notified_at,
       c.watch_id IS NOT NULL AS notified
FROM watch_rules w LEFT JOIN (SELECT DISTINCT watch_id FROM created) c ON w.watch_id = c.watch_id"""

_INGESTED_CTE = _TRIAGE_BASE + _WINNERS_CTE + """,
ingested AS (
  SELECT date, premise_code, item_code, price, strftime(date, '%Y-%m') AS period FROM winners
  UNION ALL
  SELECT f.date, f.premise_code, f.item_code, f.price, strftime(f.date, '%Y-%m') AS period
  FROM price_facts f
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.date = f.date AND w.premise_code = f.premise_code
                    AND w.item_code = f.item_code)),
new_groups AS (
  SELECT f.date, f.item_code, p.state, min(f.price) AS min_price, max(f.price) AS max_price,
         sum(CAST(f.price * 100 AS HUGEINT)) AS cents, count(*) AS n
  FROM ingested f JOIN premises p ON f.premise_code = p.premise_code
  WHERE p.state IS NOT NULL
  GROUP BY f.date, f.item_code, p.state),
new_rollup AS (
  SELECT date, item_code, state, min_price, max_price,
         CAST(CAST((cents * 200 + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4))
              AS DECIMAL(10,4)) AS avg_price,
         CAST(n AS BIGINT) AS sample_count, strftime(date, '%Y-%m') AS period
  FROM new_groups),
facts_in AS (SELECT * FROM price_facts),""" + ROLLUP_CTE.lstrip("\n")

STREAM_ROLLUP_SQL = _INGESTED_CTE + "\nSELECT * FROM new_rollup"

REBUILD_ROLLUP_PERIOD_SQL = _INGESTED_CTE + """,
fresh AS (SELECT * FROM new_rollup WHERE period = '2026-07')
SELECT * FROM fresh
UNION ALL
SELECT r.* FROM rollup r
WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.date = r.date AND n.item_code = r.item_code
                  AND n.state = r.state)"""

STREAM_QUARANTINE_MONITOR_SQL = f"""WITH t AS ({TRIAGE_COUNTS_SQL})
SELECT file_id, rows_read, rows_upserted, rows_malformed, rows_orphaned, quarantine_rate FROM t"""

READ_PRICE_CSV_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_id, line_no) * FROM price_rows)
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS BIGINT) AS ordinal,
       COALESCE(date, '') AS date, COALESCE(premise_code, '') AS premise_code,
       COALESCE(item_code, '') AS item_code, COALESCE(price, '') AS price
FROM lines"""

SYNC_MONTHS_SQL = f"""WITH tc AS ({TRIAGE_COUNTS_SQL}),
lc AS ({LOOKUP_TRIAGE_COUNTS_SQL}),
plan AS ({PLAN_SOURCE_FILES_SQL}),
wanted AS (SELECT * FROM (VALUES (0, 'lookup_item', NULL), (1, 'lookup_premise', NULL),
                                 (2, 'prices', '2026-07'), (3, 'prices', '2026-08'), (4, 'prices', '2026-09'))
           AS t(seq, dataset, period)),
latest AS (SELECT dataset, period, arg_max(file_id, staged_at) AS file_id FROM staged_files
           GROUP BY dataset, period),
chosen AS (SELECT w.seq, w.dataset, w.period, l.file_id, p.action
           FROM wanted w LEFT JOIN latest l ON l.dataset = w.dataset AND l.period IS NOT DISTINCT FROM w.period
           LEFT JOIN plan p ON p.file_id = l.file_id),
assessed AS (SELECT *, CASE WHEN file_id IS NULL OR action = 'error' THEN 'failed'
                          WHEN action = 'skip' THEN 'skipped' ELSE 'completed' END AS own FROM chosen),
gated AS (SELECT j.*, CASE WHEN EXISTS (SELECT 1 FROM assessed e WHERE e.seq < j.seq AND e.seq < 2
                                        AND e.own = 'failed') THEN 'failed' ELSE own END AS outcome
          FROM assessed j)
SELECT g.dataset, g.period, g.file_id, g.outcome,
       CAST(CASE WHEN g.outcome = 'completed' THEN COALESCE(t.rows_read, l.rows_read, 0) ELSE 0 END AS BIGINT)
         AS rows_read,
       CAST(CASE WHEN g.outcome = 'completed' THEN COALESCE(t.rows_upserted, l.rows_upserted, 0) ELSE 0 END
            AS BIGINT) AS rows_upserted,
       CAST(CASE WHEN g.outcome = 'completed' THEN COALESCE(t.rows_quarantined, l.rows_quarantined, 0) ELSE 0 END
            AS BIGINT) AS rows_quarantined,
       CAST(CASE WHEN g.outcome = 'completed' THEN COALESCE(t.rows_malformed, l.rows_malformed, 0) ELSE 0 END
            AS BIGINT) AS rows_malformed
FROM gated g
LEFT JOIN tc t ON g.dataset = 'prices' AND t.file_id = g.file_id
LEFT JOIN lc l ON g.dataset = l.dataset AND l.file_id = g.file_id"""

PREMISE_PRICE_INDEX_SQL = _BASE + """,
nat AS (SELECT item_code, date,
               (2 * sum(CAST(avg_price * 10000 AS HUGEINT) * sample_count) + sum(sample_count))
                 // (2 * sum(sample_count)) AS n4
        FROM rollup GROUP BY item_code, date),
per AS (SELECT f.premise_code, f.period, count(*) AS observations,
               sum(CAST(f.price * 100 AS HUGEINT)) AS cents, sum(n.n4) AS nat
        FROM price_facts f JOIN nat n ON f.item_code = n.item_code AND f.date = n.date
        GROUP BY f.premise_code, f.period)
SELECT premise_code, period, CAST(observations AS BIGINT) AS observations,
       CAST((2 * cents * 1000000 + nat) // (2 * nat) AS DOUBLE) / 100 AS price_index
FROM per"""

PRICE_DISPERSION_SQL = _BASE + """
SELECT item_code, date, count(*) AS states, min(avg_price) AS lowest, max(avg_price) AS highest,
       CAST(max(avg_price) - min(avg_price) AS DECIMAL(11,4)) AS gap,
       CAST(max(avg_price) - min(avg_price) AS DOUBLE)
         / nullif(sum(CAST(avg_price AS DOUBLE) * sample_count) / sum(sample_count), 0) AS ratio
FROM rollup GROUP BY item_code, date"""

ALERT_DELIVERY_STATUS_SQL = """
WITH days AS (SELECT observed_on FROM alert_log UNION SELECT observed_on FROM outbox_notices)
SELECT observed_on, (SELECT count(*) FROM alert_log a WHERE a.observed_on = d.observed_on) AS alerts,
       (SELECT count(taken_at) FROM outbox_notices n WHERE n.observed_on = d.observed_on) AS taken,
       (SELECT count(*) - count(taken_at) FROM outbox_notices n WHERE n.observed_on = d.observed_on) AS pending
FROM days d"""

CATEGORY_PRICE_INDEX_SQL = f"""WITH RECURSIVE {ITEMS_CTE},
m AS (SELECT item_category, item_code, premise_code, date_trunc('month', date) AS month, avg(CAST(price AS DOUBLE)) AS m
      FROM price_facts JOIN items USING (item_code) WHERE price > 0 AND item_category IS NOT NULL GROUP BY ALL),
links AS (SELECT b.item_category, b.month, count(a.m) AS pairs, exp(avg(ln(b.m / a.m))) AS link
          FROM m b LEFT JOIN m a ON a.item_code = b.item_code AND a.premise_code = b.premise_code
            AND a.month = b.month - INTERVAL 1 MONTH GROUP BY ALL),
chain AS (SELECT *, CAST(100 AS DOUBLE) AS index FROM links WHERE pairs = 0
          UNION ALL
          SELECT l.*, c.index * l.link FROM chain c JOIN links l ON l.item_category = c.item_category
            AND l.month = c.month + INTERVAL 1 MONTH AND l.pairs > 0)
SELECT item_category, strftime(month, '%Y-%m') AS period, pairs, link, index FROM chain"""

SUSPECT_PRICES_SQL = f"""WITH f AS ({INGEST_MONTHLY_PRICES_SQL}),
medians AS (SELECT item_code, period, quantile_cont(CAST(price AS DOUBLE), 0.5) AS m FROM f GROUP BY ALL)
SELECT date, premise_code, item_code, price, CAST(m AS DECIMAL(9,3)) AS median
FROM (SELECT f.*, CAST(m AS DECIMAL(12,3)) AS m FROM f JOIN medians USING (item_code, period))
WHERE m > 0 AND (price >= 10 * m OR 10 * price <= m)"""
