"""Reference SQL for the reports, in DuckDB's dialect.

Each constant states, as plain SQL over views named after the tables
(``hired_employees``, ``departments``, ``jobs``, ``landing_files``), what the
Spark job of the same name returns. The test suite runs both and compares
them; the Spark jobs never use these strings.
"""

from __future__ import annotations

# White space as Java's Unicode-aware \s sees it.
_WS = r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_P = (r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
      r"(Z|[+-]\d{2}:\d{2})?$")


def _g(i: int) -> str:
    return f"regexp_extract(t, '{_P}', {i})"


def _d(i: int, default: str) -> str:
    return f"coalesce(nullif({_g(i)}, ''), '{default}')"


_CANONICAL = (f"{_g(1)} || '-' || {_d(2, '01')} || '-' || {_d(3, '01')} || ' ' || "
              f"{_d(4, '00')} || ':' || {_d(5, '00')} || ':' || {_d(6, '00')} || '.' || "
              f"rpad(substr({_g(7)}, 1, 6), 6, '0')")

# Every hire with its readable time (hire_ts NULL when unreadable).
HIRE_TIMES_CTE = f"""
hire_times AS (
  SELECT h.*,
    CASE WHEN regexp_matches(t, '{_P}')
          AND CAST({_d(4, '00')} AS INT) < 24 AND CAST({_d(5, '00')} AS INT) < 60
          AND CAST({_d(6, '00')} AS INT) < 60
         THEN TRY_CAST({_CANONICAL} AS TIMESTAMP) END AS hire_ts,
    CASE WHEN regexp_matches(t, '{_P}') THEN {_g(8)} END AS zone,
    CASE WHEN regexp_matches(t, '{_P}') THEN {_g(4)} <> '' END AS has_time
  FROM (SELECT *, regexp_replace(datetime, '^{_WS}+|{_WS}+$', '', 'g') AS t
        FROM hired_employees) h
),
timed AS (
  SELECT *, CAST(year(hire_ts) AS INT) AS hire_year, CAST(quarter(hire_ts) AS INT) AS hire_quarter
  FROM hire_times
)"""


def _with(body: str) -> str:
    return f"WITH {HIRE_TIMES_CTE}\n{body}"


def name_key_sql(col: str) -> str:
    return f"lower(regexp_replace(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'))"


PARSE_HIRE_DATETIME_SQL = _with("""
SELECT id, hire_ts, hire_year, hire_quarter FROM timed""")

_QUARTERS = ",\n  ".join(
    f"CAST(count(*) FILTER (WHERE hire_quarter = {q}) AS BIGINT) AS q{q}" for q in (1, 2, 3, 4))

HIRES_BY_QUARTER_SQL = _with(f"""
SELECT d.name AS department, j.title AS job,
  {_QUARTERS}
FROM timed h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
WHERE h.hire_year = 2021
GROUP BY d.name, j.title
ORDER BY d.name ASC NULLS LAST, j.title ASC NULLS LAST""")

HIRES_BY_QUARTER_ALL_YEARS_SQL = _with(f"""
SELECT h.hire_year AS year, d.name AS department, j.title AS job,
  {_QUARTERS}
FROM timed h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
WHERE h.hire_ts IS NOT NULL
GROUP BY h.hire_year, d.name, j.title""")

HIRES_BY_QUARTER_WITH_TOTALS_SQL = _with(f"""
, pairs AS (
  SELECT d.name AS department, j.title AS job, {_QUARTERS}
  FROM timed h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
  WHERE h.hire_year = 2021 GROUP BY d.name, j.title)
SELECT 'pair' AS level, department, job, q1, q2, q3, q4, q1 + q2 + q3 + q4 AS total FROM pairs
UNION ALL
SELECT 'department', department, NULL, sum(q1)::BIGINT, sum(q2)::BIGINT, sum(q3)::BIGINT,
       sum(q4)::BIGINT, (sum(q1) + sum(q2) + sum(q3) + sum(q4))::BIGINT FROM pairs GROUP BY department
UNION ALL
SELECT 'all', NULL, NULL, coalesce(sum(q1), 0)::BIGINT, coalesce(sum(q2), 0)::BIGINT,
       coalesce(sum(q3), 0)::BIGINT, coalesce(sum(q4), 0)::BIGINT,
       coalesce(sum(q1) + sum(q2) + sum(q3) + sum(q4), 0)::BIGINT FROM pairs""")

_DEPARTMENT_COUNTS = """
SELECT d.id AS department_id, d.name AS department_name, CAST(count(h.id) AS BIGINT) AS total_hired
FROM timed h JOIN departments d ON h.department_id = d.id
WHERE h.hire_year = 2021
GROUP BY d.id, d.name"""

HIRES_PER_DEPARTMENT_SQL = _with(_DEPARTMENT_COUNTS)

DEPARTMENTS_ABOVE_MEAN_SQL = _with(f"""
, counts AS ({_DEPARTMENT_COUNTS})
SELECT c.* FROM counts c
WHERE c.total_hired > (SELECT avg(total_hired) FROM counts)
ORDER BY c.total_hired DESC, c.department_id ASC""")

MEAN_HIRES_PER_DEPARTMENT_SQL = _with(f"""
, counts AS ({_DEPARTMENT_COUNTS})
SELECT CAST(count(*) AS BIGINT) AS departments,
       CAST(coalesce(sum(total_hired), 0) AS BIGINT) AS total_hired,
       CAST(avg(total_hired) AS DOUBLE) AS mean_hired
FROM counts""")

DEPARTMENT_HIRE_SHARE_SQL = _with(f"""
, counts AS ({_DEPARTMENT_COUNTS})
SELECT department_id, total_hired,
       CAST(total_hired AS DOUBLE) / (SELECT sum(total_hired) FROM counts) AS share
FROM counts""")

_YEARLY_DEPARTMENT_COUNTS = """
SELECT h.hire_year AS year, d.id AS department_id, d.name AS department_name,
       CAST(count(h.id) AS BIGINT) AS total_hired
FROM timed h JOIN departments d ON h.department_id = d.id
WHERE h.hire_ts IS NOT NULL
GROUP BY h.hire_year, d.id, d.name"""

DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL = _with(f"""
, counts AS ({_YEARLY_DEPARTMENT_COUNTS}),
means AS (SELECT year, CAST(avg(total_hired) AS DOUBLE) AS mean_hired FROM counts GROUP BY year)
SELECT c.year, c.department_id, c.department_name, c.total_hired, m.mean_hired
FROM counts c JOIN means m USING (year)
WHERE c.total_hired > m.mean_hired""")

DEPARTMENT_HIRE_RANK_BY_YEAR_SQL = _with(f"""
, counts AS ({_YEARLY_DEPARTMENT_COUNTS})
SELECT year, department_id, department_name, total_hired,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_hired DESC) AS INT) AS hire_rank
FROM counts""")

JOBS_ABOVE_MEAN_SQL = _with("""
, counts AS (
  SELECT j.id AS job_id, j.title AS job_title, CAST(count(h.id) AS BIGINT) AS total_hired
  FROM timed h JOIN jobs j ON h.job_id = j.id
  WHERE h.hire_year = 2021 GROUP BY j.id, j.title)
SELECT * FROM counts WHERE total_hired > (SELECT avg(total_hired) FROM counts)
ORDER BY total_hired DESC, job_id ASC""")

FIRST_LAST_HIRE_PER_DEPARTMENT_SQL = _with("""
SELECT d.id AS department_id, min(h.hire_ts) AS first_hire_ts, max(h.hire_ts) AS last_hire_ts,
       CAST(count(*) AS BIGINT) AS dated_hires
FROM timed h JOIN departments d ON h.department_id = d.id
WHERE h.hire_ts IS NOT NULL GROUP BY d.id""")

TOP_JOBS_PER_DEPARTMENT_SQL = _with("""
, counts AS (
  SELECT h.department_id, j.id AS job_id, j.title AS job_title, CAST(count(*) AS BIGINT) AS hires
  FROM timed h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
  WHERE h.hire_year = 2021 GROUP BY h.department_id, j.id, j.title),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY department_id ORDER BY hires DESC, job_id) AS INT)
            AS job_rank FROM counts)
SELECT department_id, job_rank, job_id, job_title, hires FROM ranked WHERE job_rank <= 3""")

DEPARTMENTS_WITHOUT_HIRES_SQL = _with("""
SELECT d.id AS department_id, d.name AS department_name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM timed h WHERE h.department_id = d.id AND h.hire_year = 2021)""")

DISTINCT_JOBS_PER_DEPARTMENT_SQL = _with("""
SELECT h.department_id, CAST(count(DISTINCT h.job_id) AS BIGINT) AS distinct_jobs,
       CAST(count(*) AS BIGINT) AS hires
FROM timed h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
WHERE h.hire_year = 2021 GROUP BY h.department_id""")

HIRES_BY_MONTH_SQL = _with("""
SELECT hire_year AS year, CAST(month(hire_ts) AS INT) AS month, CAST(count(*) AS BIGINT) AS hires,
       CAST(count(department_id) AS BIGINT) AS with_known_department
FROM timed WHERE hire_ts IS NOT NULL GROUP BY 1, 2""")

YEAR_SUMMARY_SQL = _with("""
, flagged AS (
  SELECT h.hire_year,
         h.department_id IN (SELECT id FROM departments) AS kd,
         h.job_id IN (SELECT id FROM jobs) AS kj
  FROM timed h)
SELECT hire_year AS year, CAST(count(*) AS BIGINT) AS hires,
       CAST(count(*) FILTER (WHERE kd) AS BIGINT) AS known_department,
       CAST(count(*) FILTER (WHERE kj) AS BIGINT) AS known_job,
       CAST(count(*) FILTER (WHERE kd AND kj) AS BIGINT) AS known_both
FROM flagged GROUP BY hire_year""")

UNMATCHED_HIRES_SQL = """
WITH s AS (
  SELECT h.id, h.department_id, h.job_id,
    CASE WHEN h.department_id IS NULL THEN 'null'
         WHEN h.department_id NOT IN (SELECT id FROM departments) THEN 'unknown' ELSE 'ok' END
      AS department_status,
    CASE WHEN h.job_id IS NULL THEN 'null'
         WHEN h.job_id NOT IN (SELECT id FROM jobs) THEN 'unknown' ELSE 'ok' END AS job_status
  FROM hired_employees h)
SELECT * FROM s WHERE department_status <> 'ok' OR job_status <> 'ok'"""

ENRICH_HIRES_SQL = _with("""
SELECT h.id, h.name, h.datetime, h.hire_ts, h.department_id, d.name AS department_name,
       h.job_id, j.title AS job_title
FROM timed h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id""")

HIRE_DATETIME_QUALITY_SQL = _with("""
, forms AS (
  SELECT CASE WHEN datetime IS NULL THEN 'null'
              WHEN hire_ts IS NULL THEN 'unreadable'
              WHEN NOT has_time THEN 'date_only'
              WHEN zone = 'Z' THEN 'utc'
              WHEN zone <> '' THEN 'offset'
              ELSE 'local' END AS form,
         datetime <> t AS padded
  FROM hire_times)
SELECT form, CAST(count(*) AS BIGINT) AS hires, CAST(count(*) FILTER (WHERE padded) AS BIGINT) AS padded
FROM forms GROUP BY form""")

INVALID_HIRE_DATETIMES_SQL = _with("""
SELECT id, datetime, department_id, job_id FROM hire_times
WHERE datetime IS NOT NULL AND hire_ts IS NULL""")

OFFSET_BOUNDARY_HIRES_SQL = _with("""
, shifted AS (
  SELECT id, datetime, hire_ts AS local,
         hire_ts - to_minutes(CAST((CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END) *
           (CAST(substr(zone, 2, 2) AS INT) * 60 + CAST(substr(zone, 5, 2) AS INT)) AS BIGINT)) AS utc
  FROM hire_times
  WHERE hire_ts IS NOT NULL AND zone NOT IN ('', 'Z')
    AND (CAST(substr(zone, 2, 2) AS INT) * 60 + CAST(substr(zone, 5, 2) AS INT)) <> 0)
SELECT id, datetime, CAST(year(local) AS INT) AS local_year, CAST(quarter(local) AS INT) AS local_quarter,
       CAST(year(utc) AS INT) AS utc_year, CAST(quarter(utc) AS INT) AS utc_quarter
FROM shifted
WHERE year(local) <> year(utc) OR quarter(local) <> quarter(utc)""")

HIRES_TABLE_PROFILE_SQL = """
SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(id) AS BIGINT) AS nulls,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_values, CAST(NULL AS INT) AS max_length
FROM hired_employees
UNION ALL SELECT 'name', count(*), count(*) - count(name), count(DISTINCT name), max(length(name))
FROM hired_employees
UNION ALL SELECT 'datetime', count(*), count(*) - count(datetime), count(DISTINCT datetime),
       max(length(datetime)) FROM hired_employees
UNION ALL SELECT 'department_id', count(*), count(*) - count(department_id),
       count(DISTINCT department_id), NULL FROM hired_employees
UNION ALL SELECT 'job_id', count(*), count(*) - count(job_id), count(DISTINCT job_id), NULL
FROM hired_employees"""

DUPLICATE_HIRE_CANDIDATES_SQL = f"""
WITH keyed AS (
  SELECT id, {name_key_sql('name')} AS k,
         regexp_replace(datetime, '^{_WS}+|{_WS}+$', '', 'g') AS dt, department_id, job_id
  FROM hired_employees WHERE name IS NOT NULL),
grouped AS (
  SELECT id, min(id) OVER w AS group_id, count(*) OVER w AS group_size FROM keyed
  WINDOW w AS (PARTITION BY k, dt, department_id, job_id))
SELECT id, group_id, CAST(group_size AS BIGINT) AS group_size FROM grouped WHERE group_size >= 2"""

DEPARTMENT_NAME_CONFLICTS_SQL = f"""
WITH keyed AS (SELECT id, name, {name_key_sql('name')} AS name_key FROM departments
               WHERE name IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY name_key) AS group_size FROM keyed)
SELECT id AS department_id, name, name_key, CAST(group_size AS BIGINT) AS group_size
FROM sized WHERE group_size >= 2"""

JOB_TITLE_CONFLICTS_SQL = f"""
WITH keyed AS (SELECT id, title, {name_key_sql('title')} AS title_key FROM jobs
               WHERE title IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY title_key) AS group_size FROM keyed)
SELECT id AS job_id, title, title_key, CAST(group_size AS BIGINT) AS group_size
FROM sized WHERE group_size >= 2"""

IMPUTE_MISSING_DEPARTMENT_SQL = """
WITH training AS (
  SELECT h.job_id, h.department_id FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE h.job_id IS NOT NULL),
pairs AS (SELECT job_id, department_id, count(*) AS n FROM training GROUP BY 1, 2),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY job_id) AS total,
         row_number() OVER (PARTITION BY job_id ORDER BY n DESC, department_id) AS r FROM pairs),
model AS (SELECT job_id, department_id, n, total FROM ranked WHERE r = 1)
SELECT h.id, h.job_id, CAST(m.department_id AS INT) AS predicted_department_id,
       CAST(m.n AS BIGINT) AS support, CAST(m.n AS DOUBLE) / m.total AS confidence
FROM hired_employees h JOIN model m ON h.job_id = m.job_id
WHERE h.department_id IS NULL OR h.department_id NOT IN (SELECT id FROM departments)"""

_SERIES = """
, counted AS (
  SELECT h.department_id, (h.hire_year - 2019) * 4 + h.hire_quarter - 1 AS t
  FROM timed h JOIN departments d ON h.department_id = d.id
  WHERE h.hire_year BETWEEN 2019 AND 2023),
depts AS (SELECT DISTINCT department_id FROM counted),
grid AS (SELECT department_id, t FROM depts, range(20) r(t)),
series AS (
  SELECT g.department_id, CAST(g.t AS INT) AS t, CAST(count(c.t) AS BIGINT) AS hires
  FROM grid g LEFT JOIN counted c ON c.department_id = g.department_id AND c.t = g.t
  GROUP BY g.department_id, g.t)"""

QUARTER_OVER_QUARTER_GROWTH_SQL = _with(_SERIES + """
, lagged AS (SELECT *, lag(hires) OVER (PARTITION BY department_id ORDER BY t) AS prev_hires FROM series)
SELECT department_id, CAST(2019 + t // 4 AS INT) AS year, CAST(t % 4 + 1 AS INT) AS quarter, hires,
       prev_hires,
       CASE WHEN prev_hires > 0 THEN CAST(hires - prev_hires AS DOUBLE) / prev_hires END AS growth
FROM lagged""")

FORECAST_NEXT_QUARTER_HIRES_SQL = _with(_SERIES + """
, fit AS (SELECT department_id, regr_slope(hires, t) AS slope, regr_intercept(hires, t) AS intercept
          FROM series GROUP BY department_id)
SELECT department_id, CAST(slope AS DOUBLE) AS slope, CAST(intercept AS DOUBLE) AS intercept,
       CAST(intercept + slope * 20 AS DOUBLE) AS forecast FROM fit""")

HIRING_ANOMALY_QUARTERS_SQL = _with(_SERIES + """
, stats AS (SELECT department_id, avg(hires) AS mean_hires, stddev_pop(hires) AS sd_hires
            FROM series GROUP BY department_id)
SELECT s.department_id, CAST(2019 + s.t // 4 AS INT) AS year, CAST(s.t % 4 + 1 AS INT) AS quarter,
       s.hires, CAST(st.mean_hires AS DOUBLE) AS mean_hires, CAST(st.sd_hires AS DOUBLE) AS sd_hires
FROM series s JOIN stats st USING (department_id)
WHERE st.sd_hires > 0 AND s.hires > st.mean_hires + 3 * st.sd_hires""")

APPROX_HEAVY_HITTER_JOBS_SQL = """
WITH counts AS (SELECT job_id, count(*) AS n FROM hired_employees WHERE job_id IS NOT NULL GROUP BY 1)
SELECT job_id, CAST(n AS DOUBLE) AS hires_estimate FROM counts
WHERE n >= 0.01 * (SELECT sum(n) FROM counts)"""

STORE_HIRES_BY_YEAR_SQL = _with("""
SELECT hire_year, CAST(count(*) AS BIGINT) AS rows FROM timed GROUP BY hire_year""")

LIST_LANDING_CSV_FILES_SQL = """
SELECT path, size_bytes, modified_at FROM landing_files WHERE suffix(path, '.csv')"""

ROUTE_LANDING_FILES_SQL = """
WITH named AS (
  SELECT path, replace(regexp_extract(path, '[^/]*$'), '.csv', '') AS table_name
  FROM landing_files WHERE suffix(path, '.csv'))
SELECT path, table_name, table_name IN ('departments', 'jobs', 'hired_employees') AS routed
FROM named"""

LANDING_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(modified_at AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS objects,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE suffix(path, '.csv')) AS BIGINT) AS csv_objects
FROM landing_files GROUP BY 1"""
