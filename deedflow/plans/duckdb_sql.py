"""The same queries as DuckDB SQL, stating what the jobs compute.

Each constant is a single SELECT over the input tables registered as views
under their own names.  They restate the cleaning, keying and load rules
independently of the DataFrame code; the tests compare both.
"""

from __future__ import annotations

# Trim of leading and trailing white space, Unicode spaces included.
_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


_DATE = (
    "CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE "
    "WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE END"
)
_MONEY = (
    "CASE WHEN regexp_full_match({t}, '[+-]?\\$?(\\d+|\\d{{1,3}}(,\\d{{3}})+)(\\.\\d{{1,2}})?') "
    "THEN TRY_CAST(regexp_replace({t}, '[$,+]', '', 'g') AS DECIMAL(38,2)) END"
)
LOAD_TS = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

# Every extract row with its cleaned fields and statuses (rid numbers rows).
STAGED_CTE = f"""
x AS MATERIALIZED (
  SELECT *, row_number() OVER () AS rid, {_trim('sales_date')} AS ds, {_trim('sales_amount')} AS am,
         ({_trim('parcel_id')} = '' OR parcel_id IS NULL OR {_trim('tax_map_id')} = '' OR tax_map_id IS NULL) AS key_missing
  FROM sale_extracts),
y AS MATERIALIZED (
  SELECT *, {_DATE.format(t='ds')} AS sale_date, {_MONEY.format(t='am')} AS money FROM x),
z AS MATERIALIZED (
  SELECT *,
    CASE WHEN ds IS NULL OR ds = '' THEN 'missing' WHEN sale_date IS NOT NULL THEN 'ok' ELSE 'bad' END AS date_status,
    CASE WHEN contains(sales_amount, '...') THEN 'quarantine' WHEN am IS NULL OR am = '' THEN 'missing'
         WHEN money IS NULL OR abs(money) >= 100000000000000000 THEN 'bad' WHEN money = 1 THEN 'one_to_null' ELSE 'ok' END AS amount_status,
    left(parcel_id, 11) AS pkey
  FROM y),
s AS MATERIALIZED (
  SELECT *, CASE WHEN amount_status = 'ok' THEN money::DECIMAL(19,2) END AS amt,
    CASE WHEN key_missing THEN 'missing_key' WHEN date_status = 'bad' THEN 'bad_date'
         WHEN amount_status = 'quarantine' THEN 'quarantined' WHEN amount_status = 'missing' THEN 'missing_amount'
         WHEN amount_status = 'bad' THEN 'bad_amount' WHEN length(parcel_id) > 11 THEN 'no_parcel' ELSE 'candidate' END AS pre,
    (NOT key_missing AND date_status <> 'bad') AS staged
  FROM z)"""

_LU_TYPE = "CASE WHEN {x} IS NOT NULL THEN left(split_part({x}, '-', 1), 1) END"
_LU_SUB = "CASE WHEN {x} IS NOT NULL THEN split_part({x}, '-', 2) END"

NEW_PARCELS_CTE = f"""
best AS (
  SELECT pkey, tax_map_id, property_address, land_use_description,
    row_number() OVER (PARTITION BY pkey ORDER BY batch_id, tax_map_id NULLS LAST, property_address NULLS LAST,
                       land_use_description NULLS LAST) AS rn
  FROM s WHERE staged),
fresh AS (SELECT * FROM best WHERE rn = 1 AND pkey NOT IN (SELECT parcel_id FROM stored_parcels)),
dim AS (
  SELECT id, parcel_id, tax_map_id, property_address, land_use_type, land_use_subtype, legal_description,
         municipality, school_district, property_type, last_modified_date FROM stored_parcels
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM stored_parcels) + row_number() OVER (ORDER BY pkey), pkey,
         left(tax_map_id, 14), property_address, {_LU_TYPE.format(x='land_use_description')},
         {_LU_SUB.format(x='land_use_description')}, NULL, NULL, NULL, NULL, {LOAD_TS}
  FROM fresh)"""

SALES_CTE = """
cand AS (SELECT s.*, d.id FROM s JOIN dim d ON d.parcel_id = s.parcel_id WHERE s.pre = 'candidate'),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, sale_date, CASE WHEN sale_date IS NULL THEN amt END, CASE WHEN sale_date IS NULL THEN owner_name END
    ORDER BY batch_id, amt NULLS LAST, owner_name NULLS LAST, rid) AS rn
  FROM cand),
added AS (
  SELECT r.* FROM ranked r WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM stored_sales t WHERE t.id = r.id AND (
      (r.sale_date IS NOT NULL AND t.sales_date = r.sale_date)
      OR (r.sale_date IS NULL AND t.sales_date IS NULL AND t.sales_amount IS NOT DISTINCT FROM r.amt
          AND t.owner_name IS NOT DISTINCT FROM r.owner_name)))),
fact AS (
  SELECT id, sales_date, sales_amount, owner_name FROM stored_sales
  UNION ALL SELECT id, sale_date, amt, owner_name FROM added)"""

SALE_DATE_PARSE_SQL = f"""
WITH t AS (SELECT sales_date, {_trim('sales_date')} AS ds FROM (SELECT DISTINCT sales_date FROM sale_extracts)),
p AS (SELECT *, {_DATE.format(t='ds')} AS d FROM t)
SELECT sales_date,
  CASE WHEN ds IS NULL OR ds = '' THEN 'missing' WHEN d IS NOT NULL THEN 'ok' ELSE 'bad' END AS status,
  d AS sale_date, strftime(d, '%m/%d/%Y') AS display
FROM p"""

SALE_AMOUNT_NORMALIZE_SQL = f"""
WITH t AS (SELECT sales_amount, {_trim('sales_amount')} AS am FROM (SELECT DISTINCT sales_amount FROM sale_extracts)),
v AS (SELECT *, {_MONEY.format(t='am')} AS money FROM t)
SELECT sales_amount,
  CASE WHEN contains(sales_amount, '...') THEN 'quarantine' WHEN am IS NULL OR am = '' THEN 'missing'
       WHEN money IS NULL OR abs(money) >= 100000000000000000 THEN 'bad' WHEN money = 1 THEN 'one_to_null' ELSE 'ok' END AS status,
  CASE WHEN NOT contains(sales_amount, '...') AND money IS NOT NULL AND abs(money) < 100000000000000000 AND money <> 1
       THEN money::DECIMAL(19,2) END AS amount
FROM v"""

LAND_USE_SPLIT_SQL = f"""
SELECT land_use_description, {_LU_TYPE.format(x='land_use_description')} AS land_use_type,
       {_LU_SUB.format(x='land_use_description')} AS land_use_subtype
FROM (SELECT DISTINCT land_use_description FROM sale_extracts)"""

PARCEL_KEY_TRUNCATE_SQL = """
SELECT parcel_id, left(parcel_id, 11) AS parcel_key, left(parcel_id, 11) <> parcel_id AS truncated
FROM (SELECT DISTINCT parcel_id FROM sale_extracts WHERE parcel_id IS NOT NULL)"""

TRUNCATED_AMOUNT_SPLIT_SQL = """
SELECT batch_id,
  count(*) FILTER (WHERE contains(sales_amount, '...')) AS quarantine_rows,
  count(*) FILTER (WHERE sales_amount IS NOT NULL AND NOT contains(sales_amount, '...')) AS fact_rows,
  count(*) FILTER (WHERE sales_amount IS NULL) AS null_rows
FROM sale_extracts GROUP BY batch_id"""

DISTINCT_STAGED_ROWS_SQL = """
SELECT parcel_id, tax_map_id, owner_name, property_address, sales_date, sales_amount, land_use_description, count(*) AS copies
FROM sale_extracts GROUP BY ALL"""

SALES_PARCEL_JOIN_SQL = """
SELECT e.batch_id, e.row_no, e.parcel_id, p.id FROM sale_extracts e JOIN stored_parcels p ON p.parcel_id = e.parcel_id"""

SURROGATE_KEYS_SQL = f"""
WITH {STAGED_CTE},
k AS (SELECT DISTINCT pkey FROM s WHERE staged AND pkey NOT IN (SELECT parcel_id FROM stored_parcels))
SELECT pkey AS parcel_id, (SELECT coalesce(max(id), 0) FROM stored_parcels) + row_number() OVER (ORDER BY pkey) AS id FROM k"""

NEW_PARCELS_PER_BATCH_SQL = f"""
WITH {STAGED_CTE},
firsts AS (SELECT pkey, min(batch_id) AS batch_id FROM s WHERE staged GROUP BY pkey),
fresh AS (SELECT batch_id, count(*) AS n FROM firsts WHERE pkey NOT IN (SELECT parcel_id FROM stored_parcels) GROUP BY batch_id),
per AS (SELECT batch_id, count(*) FILTER (WHERE staged) AS staged, count(DISTINCT CASE WHEN staged THEN pkey END) AS keys
        FROM s GROUP BY batch_id)
SELECT per.batch_id, staged, keys, coalesce(n, 0) AS new_parcels FROM per LEFT JOIN fresh USING (batch_id)"""

PARCEL_ATTRIBUTE_DRIFT_SQL = f"""
WITH {STAGED_CTE},
v AS (
  SELECT parcel_id, 'tax_map_id' AS attribute, left(tax_map_id, 14) AS extract_value FROM s WHERE staged
  UNION ALL SELECT parcel_id, 'property_address', property_address FROM s WHERE staged
  UNION ALL SELECT parcel_id, 'land_use_type', {_LU_TYPE.format(x='land_use_description')} FROM s WHERE staged
  UNION ALL SELECT parcel_id, 'land_use_subtype', {_LU_SUB.format(x='land_use_description')} FROM s WHERE staged),
c AS (SELECT parcel_id, attribute, extract_value, count(*) AS rows FROM v GROUP BY ALL)
SELECT c.parcel_id, attribute,
  CASE attribute WHEN 'tax_map_id' THEN p.tax_map_id WHEN 'property_address' THEN p.property_address
       WHEN 'land_use_type' THEN p.land_use_type ELSE p.land_use_subtype END AS stored_value,
  extract_value, rows
FROM c JOIN stored_parcels p ON p.parcel_id = c.parcel_id
WHERE stored_value IS DISTINCT FROM extract_value"""

EXTRACT_AMOUNT_CONFLICTS_SQL = f"""
WITH {STAGED_CTE}
SELECT s.batch_id, s.row_no, s.parcel_id, s.sale_date AS sales_date, t.sales_amount AS stored_amount, s.amt AS extract_amount
FROM s JOIN stored_parcels p ON p.parcel_id = s.parcel_id
JOIN stored_sales t ON t.id = p.id AND t.sales_date = s.sale_date
WHERE s.date_status = 'ok' AND s.amount_status IN ('ok', 'one_to_null') AND t.sales_amount IS DISTINCT FROM s.amt"""

DIM_PARCEL_LOAD_SQL = f"""
WITH {STAGED_CTE}, {NEW_PARCELS_CTE}
SELECT * FROM dim"""

SALES_EXTRACT_LOAD_SQL = f"""
WITH {STAGED_CTE}, {NEW_PARCELS_CTE}, {SALES_CTE}
SELECT * FROM fact"""

PARCEL_CLEAN_SALES_SQL = f"""
WITH {STAGED_CTE}, {NEW_PARCELS_CTE}, {SALES_CTE}
SELECT d.parcel_id, d.property_address, d.land_use_type, f.sales_date, f.sales_amount, f.owner_name
FROM fact f JOIN dim d ON d.id = f.id"""

LOAD_RECONCILIATION_SQL = f"""
WITH {STAGED_CTE}, {NEW_PARCELS_CTE}, {SALES_CTE}
SELECT batch_id, outcome, count(*) AS rows FROM (
  SELECT batch_id, CASE WHEN pre <> 'candidate' THEN pre WHEN rid IN (SELECT rid FROM added) THEN 'loaded' ELSE 'duplicate' END AS outcome
  FROM s) GROUP BY ALL"""

FACT_SALES_LOAD_SQL = (
    f"WITH {STAGED_CTE}, {NEW_PARCELS_CTE}, {SALES_CTE} SELECT id, sale_date AS sales_date, amt AS sales_amount, owner_name FROM added"
).replace("FROM sale_extracts)", "FROM sale_extracts WHERE batch_id = (SELECT min(batch_id) FROM sale_extracts))", 1)

AMOUNT_ERRORS_LOAD_SQL = """
SELECT batch_id, parcel_id, tax_map_id, owner_name, property_address, sales_date, sales_amount, land_use_description
FROM sale_extracts WHERE contains(sales_amount, '...')"""

MISSING_RESIDENTIAL_SQL = """
SELECT parcel_id FROM stored_parcels p WHERE NOT EXISTS (SELECT 1 FROM stored_residential r WHERE r.id = p.id)
ORDER BY parcel_id DESC"""

MISSING_SITE_DETAILS_SQL = """
SELECT parcel_id FROM stored_parcels WHERE municipality IS NULL ORDER BY parcel_id DESC"""

PENDING_PARCELS_SQL = """
SELECT kind, parcel_id, count(DISTINCT attempt_id) FILTER (WHERE status IN ('failed', 'timeout')) AS failures
FROM detail_attempts GROUP BY kind, parcel_id HAVING count(*) FILTER (WHERE status = 'ok') = 0"""

DETAIL_WORK_RESUME_SQL = """
WITH todo AS (
  SELECT 'site' AS kind, parcel_id FROM stored_parcels WHERE municipality IS NULL
  UNION ALL
  SELECT 'residential', parcel_id FROM stored_parcels p WHERE NOT EXISTS (SELECT 1 FROM stored_residential r WHERE r.id = p.id)),
a AS (SELECT DISTINCT * FROM detail_attempts),
h AS (
  SELECT kind, parcel_id, count(DISTINCT attempt_id) AS attempts, max(started_at) AS last_started_at,
    arg_max_null(status, (started_at, attempt_id)) AS last_status, count(*) FILTER (WHERE status = 'ok') AS ok
  FROM a GROUP BY kind, parcel_id)
SELECT t.kind, t.parcel_id, coalesce(h.attempts, 0)::INTEGER AS attempts, h.last_started_at, h.last_status
FROM todo t LEFT JOIN h ON h.kind = t.kind AND h.parcel_id = t.parcel_id
WHERE coalesce(h.ok, 0) = 0"""

FIRST_HIT_PER_PARCEL_SQL = """
SELECT kind, parcel_id, page_id, hit_rank, captured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, parcel_id ORDER BY hit_rank NULLS LAST, captured_at DESC, page_id) AS rn
  FROM captured_pages WHERE kind IN ('site', 'residential') AND parcel_id IS NOT NULL) WHERE rn = 1"""

MUNICIPALITY_YEAR_SALES_SQL = """
SELECT p.municipality, year(s.sales_date)::INTEGER AS year, count(*) AS sales, count(s.sales_amount) AS priced,
  sum(s.sales_amount)::DECIMAL(29,2) AS total_amount,
  CASE WHEN count(s.sales_amount) > 0 THEN sum(s.sales_amount)::DOUBLE / count(s.sales_amount) END AS mean_amount
FROM stored_sales s JOIN stored_parcels p ON p.id = s.id WHERE s.sales_date IS NOT NULL GROUP BY 1, 2"""

LATEST_SALE_PER_PARCEL_SQL = """
WITH l AS (
  SELECT id, max(sales_date) AS last_date, arg_max_null(sales_amount, sales_date) AS last_amount,
         arg_max_null(owner_name, sales_date) AS last_owner, count(*) AS sales
  FROM stored_sales GROUP BY id)
SELECT p.parcel_id, p.id, l.last_date, l.last_amount, l.last_owner, coalesce(l.sales, 0) AS sales
FROM stored_parcels p LEFT JOIN l ON l.id = p.id"""

REPEAT_SALES_PAIRS_SQL = """
SELECT * FROM (
  SELECT id, sales_date, sales_amount,
    lag(sales_date) OVER w AS prev_date, lag(sales_amount) OVER w AS prev_amount,
    (sales_date - lag(sales_date) OVER w)::INTEGER AS days,
    sales_amount::DOUBLE / (lag(sales_amount) OVER w)::DOUBLE AS ratio
  FROM stored_sales WHERE sales_date IS NOT NULL AND sales_amount > 0
  WINDOW w AS (PARTITION BY id ORDER BY sales_date)) WHERE prev_date IS NOT NULL"""

QUICK_RESALES_SQL = """
SELECT q.id, p.parcel_id, q.prev_date, q.sales_date, q.days FROM (
  SELECT id, sales_date, lag(sales_date) OVER (PARTITION BY id ORDER BY sales_date) AS prev_date,
         (sales_date - lag(sales_date) OVER (PARTITION BY id ORDER BY sales_date))::INTEGER AS days
  FROM stored_sales WHERE sales_date IS NOT NULL) q
LEFT JOIN stored_parcels p ON p.id = q.id WHERE q.prev_date IS NOT NULL AND q.days <= 365"""

DETAIL_COVERAGE_SQL = """
SELECT p.municipality, count(*) AS parcels, count(p.municipality) AS with_site,
  count(r.id) AS with_residential, count(r.card) AS with_card
FROM stored_parcels p LEFT JOIN stored_residential r ON r.id = p.id GROUP BY 1"""

LAND_USE_YEAR_COUNTS_SQL = f"""
WITH t AS (SELECT *, {_DATE.format(t=_trim('sales_date'))} AS d FROM sale_extracts)
SELECT {_LU_TYPE.format(x='land_use_description')} AS land_use_type, year(d)::INTEGER AS year, count(*) AS rows,
       count(DISTINCT parcel_id) AS parcels
FROM t WHERE d IS NOT NULL GROUP BY 1, 2"""

CONSTRAINT_CHECK_SQL = """
SELECT 'stored_parcels' AS table_name, 'parcel_id_null' AS rule, id::VARCHAR AS key_value, count(*) AS rows
  FROM stored_parcels WHERE parcel_id IS NULL GROUP BY id
UNION ALL SELECT 'stored_parcels', 'parcel_id_length', id::VARCHAR, count(*) FROM stored_parcels WHERE length(parcel_id) > 11 GROUP BY id
UNION ALL SELECT 'stored_parcels', 'tax_map_id_length', id::VARCHAR, count(*) FROM stored_parcels WHERE length(tax_map_id) > 14 GROUP BY id
UNION ALL SELECT 'stored_parcels', 'land_use_type_length', id::VARCHAR, count(*) FROM stored_parcels WHERE length(land_use_type) > 1 GROUP BY id
UNION ALL SELECT 'stored_parcels', 'parcel_id_unique', parcel_id, count(*) FROM stored_parcels WHERE parcel_id IS NOT NULL
  GROUP BY parcel_id HAVING count(*) > 1
UNION ALL SELECT 'stored_parcels', 'id_unique', id::VARCHAR, count(*) FROM stored_parcels GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stored_sales', 'parcel_ref', id::VARCHAR, count(*) FROM stored_sales s
  WHERE NOT EXISTS (SELECT 1 FROM stored_parcels p WHERE p.id = s.id) GROUP BY id
UNION ALL SELECT 'stored_sales', 'sale_unique', id::VARCHAR || '|' || strftime(sales_date, '%Y-%m-%d'), count(*) FROM stored_sales
  WHERE sales_date IS NOT NULL GROUP BY id, sales_date HAVING count(*) > 1
UNION ALL SELECT 'stored_residential', 'id_unique', id::VARCHAR, count(*) FROM stored_residential GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stored_residential', 'parcel_ref', id::VARCHAR, count(*) FROM stored_residential r
  WHERE NOT EXISTS (SELECT 1 FROM stored_parcels p WHERE p.id = r.id) GROUP BY id"""

LATE_CAPTURE_ROWS_SQL = """
WITH g AS (SELECT batch_id, row_no, max(captured_at) AS mx FROM sale_extracts GROUP BY 1, 2),
c AS (SELECT batch_id, row_no, max(mx) OVER (ORDER BY batch_id, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM g)
SELECT e.batch_id, e.row_no, e.captured_at, floor(epoch_us(c.clock - e.captured_at) / 1000000)::BIGINT AS lag_seconds
FROM sale_extracts e JOIN c USING (batch_id, row_no)
WHERE c.clock IS NOT NULL AND epoch_us(c.clock - e.captured_at) > 3600000000"""

_SEARCH = f"""
WITH t AS (SELECT *, {_DATE.format(t=_trim('sales_date'))} AS d,
                 lower(regexp_replace(property_address, '^[\\s\\p{{Z}}]*[0-9]*[\\s\\p{{Z}}]*', '')) AS street
           FROM sale_extracts)
SELECT batch_id, row_no, parcel_id, property_address, d AS sale_date FROM t
WHERE property_address IS NOT NULL AND starts_with(street, '@prefix') AND d BETWEEN DATE '@start' AND DATE '@end'"""



def _search(prefix: str, start: str, end: str) -> str:
    return _SEARCH.replace("@prefix", prefix).replace("@start", start).replace("@end", end)


SALES_SEARCH_SQL = _search("m", "1900-01-01", "2099-12-31")
TRAILING_YEAR_SALES_SQL = _search("", "2025-12-31", "2026-12-31")

BACKFILL_SLICES_SQL = f"""
WITH t AS (SELECT year({_DATE.format(t=_trim('sales_date'))})::INTEGER AS y,
                  lower(left(regexp_replace(property_address, '^[\\s\\p{{Z}}]*[0-9]*[\\s\\p{{Z}}]*', ''), 1)) AS l
           FROM sale_extracts),
r AS (SELECT min(y) AS lo, max(y) AS hi FROM t),
sl AS (SELECT (hi - y.y) * 26 + (ascii(l.l) - 96) AS slice_no, y.y AS year, l.l AS letter
       FROM r, (SELECT unnest(range(lo, hi + 1)) AS y FROM r) y,
            (SELECT chr(97 + i::INTEGER) AS l FROM range(26) AS t(i)) l),
c AS (SELECT y, l, count(*) AS n FROM t, r WHERE y BETWEEN lo AND hi AND regexp_full_match(l, '[a-z]') GROUP BY 1, 2)
SELECT slice_no::INTEGER AS slice_no, year, letter, make_date(year, 1, 1) AS start_date, make_date(year, 12, 31) AS end_date,
       coalesce(n, 0) AS sales
FROM sl LEFT JOIN c ON c.y = sl.year AND c.l = sl.letter"""

# Backfill over the data's whole year range: rows get a slice (year of the
# parsed date descending, then street letter) and the slice order replaces
# batch order.
_SLICED = f"""
sliced AS (
  SELECT * FROM (
    SELECT e.*, year({_DATE.format(t=_trim('sales_date'))})::INTEGER AS sy,
           lower(left(regexp_replace(property_address, '^[\\s\\p{{Z}}]*[0-9]*[\\s\\p{{Z}}]*', ''), 1)) AS sl
    FROM sale_extracts e),
    (SELECT min(year({_DATE.format(t=_trim('sales_date'))}))::INTEGER AS lo,
            max(year({_DATE.format(t=_trim('sales_date'))}))::INTEGER AS hi FROM sale_extracts) r
  WHERE sy BETWEEN lo AND hi AND regexp_full_match(sl, '[a-z]')),
sliced2 AS (SELECT * EXCLUDE (lo, hi, sy, sl), (hi - sy) * 26 + (ascii(sl) - 96) AS slice_no FROM sliced)"""

YEAR_BACKFILL_LOAD_SQL = (
    f"WITH {_SLICED}, {STAGED_CTE}, {NEW_PARCELS_CTE}, {SALES_CTE} SELECT * FROM dim"
    .replace("FROM sale_extracts),\ny AS", "FROM sliced2),\ny AS", 1)
    .replace("PARTITION BY pkey ORDER BY batch_id,", "PARTITION BY pkey ORDER BY slice_no,")
)
