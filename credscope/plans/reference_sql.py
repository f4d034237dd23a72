"""Reference SQL, in DuckDB's dialect, for the jobs whose result is fully determined.

Each ``*_SQL`` constant computes the same rows as the job of the same name
over the raw tables registered as views (transcript_rows, credential_awards,
upload_rows, export_files). The tests run both and compare. The SQL is
written independently of the Spark code: it re-states the cleaning rules with
DuckDB's own functions, so a shared mistake is unlikely.
"""

from __future__ import annotations

_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in _NULL_TOKENS)


def _nt(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKEN_LIST}) THEN NULL ELSE {x} END)"


def _day_first(v: str) -> str:
    return (f"(CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"AND split_part({v}, '-', 3) <> '0000' THEN try_cast("
            f"split_part({v}, '-', 3) || '-' || lpad(split_part({v}, '-', 2), 2, '0') || '-' "
            f"|| lpad(split_part({v}, '-', 1), 2, '0') AS TIMESTAMP) END)")


_ISO = (r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
        r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
        r"(Z|[+-][0-9]{2}:[0-9]{2})?")


def _iso_normal(v: str) -> str:
    """Expands the compact and slashed forms of an already null-cleaned column."""
    return (f"(CASE WHEN regexp_full_match({v}, '[0-9]{{8}}') "
            f"THEN substr({v},1,4)||'-'||substr({v},5,2)||'-'||substr({v},7,2) "
            f"WHEN regexp_full_match({v}, '[0-9]{{8}}T[0-9]{{6}}Z') "
            f"THEN substr({v},1,4)||'-'||substr({v},5,2)||'-'||substr({v},7,2)||'T'"
            f"||substr({v},10,2)||':'||substr({v},12,2)||':'||substr({v},14,2)||'Z' "
            f"WHEN regexp_full_match({v}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN replace({v}, '/', '-') ELSE {v} END)")


def _iso_parts(n: str) -> str:
    """The ISO fields of a normalised column as a struct (null when it does not match)."""
    return (f"(CASE WHEN regexp_full_match({n}, '{_ISO}') AND NOT starts_with({n}, '0000') "
            f"THEN regexp_extract({n}, '^{_ISO}$', ['y','mo','d','h','mi','s','f','z']) END)")


def _iso_from_parts(p: str) -> str:
    def g(f: str, default: str) -> str:
        return f"coalesce(nullif({p}.{f}, ''), '{default}')"

    frac = f"rpad(substr({p}.f, 1, 6), 6, '0')"
    offset_min = (f"(CASE WHEN {p}.z IN ('', 'Z') THEN 0 ELSE "
                  f"(CASE WHEN substr({p}.z,1,1) = '-' THEN -1 ELSE 1 END) * "
                  f"(CAST(substr({p}.z,2,2) AS INTEGER) * 60 + CAST(substr({p}.z,5,2) AS INTEGER)) END)")
    canon = (f"{p}.y||'-'||{p}.mo||'-'||{p}.d||' '||{g('h', '00')}||':'"
             f"||{g('mi', '00')}||':'||{g('s', '00')}||'.'||{frac}")
    return (f"(CASE WHEN {p} IS NOT NULL "
            f"THEN try_strptime({canon}, '%Y-%m-%d %H:%M:%S.%f') - to_minutes({offset_min}) END)")


def _num(v: str) -> str:
    return (f"(CASE WHEN regexp_full_match({v}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *') "
            f"THEN try_cast(trim({v}) AS DOUBLE) END)")


def _days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS DOUBLE)"


def _half_even(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


_CATS = ("learner_type", "learning_source", "delivery_type", "state", "age")
_FIRST = "first({c} ORDER BY source_file, line_no) FILTER (WHERE {c} IS NOT NULL)"

# Transcript lines with null tokens removed, parsed and with days on platform.
_TEXT = ("learner_id", "learner_name", "activity_id", *_CATS, "source", "transcript_type",
         "activity_status", "registration_date", "completion_date", "last_accessed_date",
         "percent_complete")
_LINES = f"""raw_lines AS (
  SELECT source_file, line_no, {', '.join(f"{_nt(c)} AS {c}" for c in _TEXT)}
  FROM transcript_rows),
norm_lines AS (
  SELECT *, {_iso_parts(_iso_normal('completion_date'))} AS cp,
    {_iso_parts(_iso_normal('last_accessed_date'))} AS lp
  FROM raw_lines),
lines AS (
  SELECT source_file, line_no, learner_id, learner_name, activity_id, {', '.join(_CATS)},
    source, transcript_type, activity_status,
    {_day_first('registration_date')} AS registration_ts,
    {_iso_from_parts('cp')} AS completion_ts,
    {_iso_from_parts('lp')} AS last_accessed_ts,
    {_num('percent_complete')} AS percent
  FROM norm_lines),
days AS (
  SELECT *, coalesce(last_accessed_ts, completion_ts) AS last_activity_ts,
    {_days('registration_ts', 'coalesce(last_accessed_ts, completion_ts)')} AS diff
  FROM lines),
days2 AS (
  SELECT *, CASE WHEN diff >= 0 THEN diff END AS days_on_platform FROM days)"""

_HOLDERS = f"""holders AS (
  SELECT DISTINCT {_nt('learner_id')} AS learner_id FROM credential_awards
  WHERE {_nt('learner_id')} IS NOT NULL)"""

_FEATURES = f"""features AS (
  SELECT learner_id, count(DISTINCT activity_id) AS total_courses,
    CAST(max(days_on_platform) AS DOUBLE) AS max_days,
    {', '.join(_FIRST.format(c=c) + f' AS {c}' for c in _CATS)},
    {', '.join(_FIRST.format(c=c) + f' AS {c}' for c in ('source', 'transcript_type', 'activity_status'))},
    avg(percent) AS avg_pct
  FROM days2 WHERE learner_id IS NOT NULL GROUP BY learner_id)"""

_LEARNERS = f"""{_LINES},
{_HOLDERS},
{_FEATURES},
med AS (SELECT coalesce(median(max_days), 0) AS m FROM features),
learners AS (
  SELECT f.learner_id, f.total_courses,
    CAST(coalesce(f.max_days, (SELECT m FROM med)) AS DOUBLE) AS time_on_platform,
    coalesce(nullif(f.learner_type, 'Not Available'), 'Unknown') AS learner_type,
    coalesce(nullif(f.learning_source, 'Not Available'), 'Unknown') AS learning_source,
    coalesce(nullif(f.delivery_type, 'Not Available'), 'Unknown') AS delivery_type,
    coalesce(nullif(replace(f.state, ' - IN', ''), 'Not Available'), 'Unknown') AS state,
    coalesce(nullif(f.age, 'Not Available'), 'Unknown') AS age,
    CAST(CASE WHEN h.learner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS earned_credential
  FROM features f LEFT JOIN holders h ON f.learner_id = h.learner_id)"""

TRANSCRIPT_INGEST_SQL = f"""
SELECT source_file, line_no, {_nt('learner_id')} AS learner_id, {_nt('learner_name')} AS learner_name,
  {_nt('learner_type')} AS learner_type, {_nt('activity_id')} AS activity_id,
  {_nt('delivery_type')} AS delivery_type, {_nt('learning_source')} AS learning_source,
  {_nt('state')} AS state, {_nt('age')} AS age, {_nt('registration_date')} AS registration_date,
  {_nt('completion_date')} AS completion_date, {_nt('last_accessed_date')} AS last_accessed_date,
  {_nt('source')} AS source, {_nt('transcript_type')} AS transcript_type,
  {_nt('activity_status')} AS activity_status, {_nt('percent_complete')} AS percent_complete
FROM transcript_rows"""

CREDENTIAL_HOLDERS_SQL = f"WITH {_HOLDERS} SELECT learner_id FROM holders"

PARSE_TRANSCRIPT_FIELDS_SQL = f"""WITH {_LINES}
SELECT source_file, line_no, registration_ts, completion_ts, last_accessed_ts,
  percent AS percent_complete FROM lines"""

TRANSCRIPT_ACTIVITY_DAYS_SQL = f"""WITH {_LINES}
SELECT source_file, line_no, learner_id, last_activity_ts, days_on_platform,
  coalesce(diff < 0, false) AS negative_days FROM days2"""

LEARNER_FEATURES_SQL = f"""WITH {_LINES}, {_FEATURES}
SELECT learner_id, total_courses, max_days, {', '.join(_CATS)} FROM features"""

LEARNER_PROFILE_SQL = f"""WITH {_LINES}, {_HOLDERS}, {_FEATURES}
SELECT f.learner_id, total_courses, max_days, {', '.join('f.' + c for c in _CATS)},
  source, transcript_type, activity_status,
  CAST(CASE WHEN h.learner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS earned, avg_pct
FROM features f LEFT JOIN holders h ON f.learner_id = h.learner_id"""

PREPARE_LEARNER_TABLE_SQL = f"WITH {_LEARNERS} SELECT * FROM learners"

IMPUTE_DAYS_MEDIAN_SQL = f"""WITH {_LINES}, {_FEATURES}
SELECT CAST(coalesce(median(max_days), 0) AS DOUBLE) AS median_days,
  count(*) FILTER (WHERE max_days IS NULL) AS imputed, count(*) AS learners FROM features"""

TRANSCRIPT_CREDENTIAL_FLAG_SQL = f"""WITH {_HOLDERS}
SELECT t.source_file, t.line_no, {_nt('t.learner_id')} AS learner_id,
  CAST(CASE WHEN h.learner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS earned
FROM transcript_rows t LEFT JOIN holders h ON {_nt('t.learner_id')} = h.learner_id"""

FIRST_ROW_NAMES_SQL = f"""WITH {_LINES}
SELECT learner_id, first(learner_name ORDER BY source_file, line_no) AS learner_name
FROM lines WHERE learner_id IS NOT NULL GROUP BY learner_id"""

ATTACH_LEARNER_NAMES_SQL = f"""WITH {_LEARNERS},
names AS (SELECT learner_id, first(learner_name ORDER BY source_file, line_no) AS learner_name
          FROM lines WHERE learner_id IS NOT NULL GROUP BY learner_id)
SELECT l.learner_id, n.learner_name, l.total_courses, l.time_on_platform, l.earned_credential
FROM learners l LEFT JOIN names n ON l.learner_id = n.learner_id"""


def _scored(src: str) -> str:
    """Course-count stand-in probability, percentage, score and band over ``src``."""
    return f"""p0 AS (
  SELECT *, CAST(total_courses AS DOUBLE) * total_courses
    / (CAST(total_courses AS DOUBLE) * total_courses + 1600.0) AS p FROM {src}),
p1 AS (SELECT *, {_half_even('p * 100.0')} AS credential_probability_pct FROM p0),
p2 AS (SELECT *, {_half_even('100.0 - credential_probability_pct')} AS outreach_priority_score FROM p1),
scored AS (
  SELECT *, CASE WHEN outreach_priority_score >= 0 AND outreach_priority_score <= 33 THEN 'Low Priority'
    WHEN outreach_priority_score > 33 AND outreach_priority_score <= 66 THEN 'Medium Priority'
    WHEN outreach_priority_score > 66 AND outreach_priority_score <= 100 THEN 'High Priority' END AS priority
  FROM p2),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY outreach_priority_score DESC, learner_id ASC) AS rank
  FROM scored)"""


_BATCH_COLS = ("rank, learner_id, outreach_priority_score, credential_probability_pct, priority, "
               "total_courses, time_on_platform AS days_on_platform, learner_type, learning_source, "
               "delivery_type, state")

PRIORITY_BANDS_BY_COURSES_SQL = f"""WITH {_LEARNERS}, {_scored('learners')}
SELECT learner_id, credential_probability_pct, outreach_priority_score, priority FROM scored"""

OUTREACH_RANKING_BY_COURSES_SQL = f"""WITH {_LEARNERS}, {_scored('learners')}
SELECT {_BATCH_COLS} FROM ranked"""

HIGH_PRIORITY_LIST_SQL = f"""WITH {_LEARNERS}, {_scored('learners')}
SELECT rank, learner_id, outreach_priority_score, priority FROM ranked
WHERE priority = 'High Priority'"""

FILTER_PRIORITY_BANDS_SQL = f"""WITH {_LEARNERS}, {_scored('learners')}
SELECT rank, learner_id, priority FROM ranked
WHERE priority IN ('Medium Priority', 'Low Priority')"""


def _summary(date_label: str, date_text: str, total_label: str) -> str:
    return f"""SELECT '{date_label}' AS metric, '{date_text}' AS value
UNION ALL SELECT '{total_label}', CAST(count(*) AS VARCHAR) FROM ranked
UNION ALL SELECT 'High Priority', CAST(count(*) FILTER (WHERE priority = 'High Priority') AS VARCHAR) FROM ranked
UNION ALL SELECT 'Medium Priority', CAST(count(*) FILTER (WHERE priority = 'Medium Priority') AS VARCHAR) FROM ranked
UNION ALL SELECT 'Low Priority', CAST(count(*) FILTER (WHERE priority = 'Low Priority') AS VARCHAR) FROM ranked"""


PRIORITY_SUMMARY_SQL = f"""WITH {_LEARNERS}, {_scored('learners')}
{_summary('Report Date', '2026_07_01', 'Total Learners Scored')}"""

_UP_TEXT = ("learner_id", "learner_name", "activity_id", *_CATS, "registration_date",
            "time_on_platform_days")
_UPLOADS = f"""up_raw AS (
  SELECT source_file, line_no, {', '.join(f"{_nt(c)} AS {c}" for c in _UP_TEXT)} FROM upload_rows),
up_lines AS (
  SELECT *, {_day_first('registration_date')} AS reg_ts, {_num('time_on_platform_days')} AS days
  FROM up_raw),
up_feat AS (
  SELECT learner_id, count(DISTINCT activity_id) AS total_courses,
    CAST(max(days) AS DOUBLE) AS max_days,
    {', '.join(_FIRST.format(c=c) + f' AS {c}' for c in _CATS)},
    {_FIRST.format(c='learner_name')} AS learner_name,
    {_FIRST.format(c='reg_ts')} AS reg_ts
  FROM up_lines WHERE learner_id IS NOT NULL GROUP BY learner_id),
up_med AS (SELECT coalesce(median(max_days), 0) AS m FROM up_feat),
uploads AS (
  SELECT learner_id, learner_name, CAST(reg_ts AS DATE) AS registration_date, total_courses,
    CAST(coalesce(max_days, (SELECT m FROM up_med)) AS DOUBLE) AS time_on_platform,
    coalesce(nullif(learner_type, 'Not Available'), 'Unknown') AS learner_type,
    coalesce(nullif(learning_source, 'Not Available'), 'Unknown') AS learning_source,
    coalesce(nullif(delivery_type, 'Not Available'), 'Unknown') AS delivery_type,
    coalesce(nullif(replace(state, ' - IN', ''), 'Not Available'), 'Unknown') AS state,
    coalesce(nullif(age, 'Not Available'), 'Unknown') AS age
  FROM up_feat)"""

UPLOAD_LEARNER_TABLE_SQL = f"WITH {_UPLOADS} SELECT * FROM uploads"

UPLOAD_RANKING_BY_COURSES_SQL = f"""WITH {_UPLOADS}, {_scored('uploads')}
SELECT rank, learner_id, learner_name, registration_date, outreach_priority_score,
  credential_probability_pct, priority, total_courses, time_on_platform AS days_on_platform,
  learner_type, learning_source, delivery_type, state FROM ranked"""

REGISTRATION_BOUNDS_SQL = f"""WITH {_UPLOADS}
SELECT min(registration_date) AS min_date, max(registration_date) AS max_date,
  count(*) FILTER (WHERE registration_date IS NULL) AS learners_without_date FROM uploads"""

FILTER_BY_REGISTRATION_DATE_SQL = f"""WITH {_UPLOADS}, {_scored('uploads')}
SELECT rank, learner_id, registration_date, priority FROM ranked
WHERE registration_date BETWEEN DATE '2026-06-01' AND DATE '2026-07-31'"""

UPLOAD_PRIORITY_SUMMARY_SQL = f"""WITH {_UPLOADS}, {_scored('uploads')}
{_summary('Report Generated', '2026-07-31', 'Total Learners')}"""

FILTERED_VIEW_SIZE_SQL = f"""WITH {_UPLOADS}, {_scored('uploads')},
b AS (SELECT min(registration_date) AS lo, max(registration_date) AS hi FROM ranked)
SELECT count(*) FILTER (WHERE priority = 'High Priority' AND registration_date BETWEEN b.lo AND b.hi) AS visible,
  count(*) AS total,
  count(*) FILTER (WHERE priority = 'High Priority' AND registration_date IS NULL) AS hidden_no_date
FROM ranked, b"""

_RAW_PROFILE_COLS = (
    "learner_id", "learner_name", "learner_type", "activity_id", "activity_title",
    "activity_duration", "delivery_type", "learning_source", "state", "age", "registration_date",
    "completion_date", "last_accessed_date", "source", "transcript_status", "transcript_type",
    "activity_status", "referrer_source", "college", "percent_complete", "enrollment_date",
    "vendor", "learner_status", "geography", "delivery_category", "completed_date",
    "transcript_date", "cancellation_type", "other_college",
)

TRANSCRIPT_OVERVIEW_SQL = f"""
SELECT count(DISTINCT source_file) AS files, count(*) AS rows,
  count(DISTINCT {_nt('learner_id')}) AS learners,
  (SELECT count(DISTINCT h) FROM (SELECT unnest(header) AS h FROM export_files
   WHERE file_kind = 'transcript')) AS columns
FROM transcript_rows"""

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * count({_nt(c)}) / count(*) AS fill_pct, "
    f"count(DISTINCT {_nt(c)}) AS distinct_values FROM transcript_rows"
    for c in _RAW_PROFILE_COLS)

_DROPPED_HEADERS = (
    "Cancellation Type", "Vendor", "Learner Status", "Delivery Category", "Geography",
    "Completed date", "Transcript Date", "User Registration Date Range",
    "Percent Of Expected Duration Complete", "Expected Learning Duration",
    "Learner Cancellation Date", "Other Referrer Source", "Other Learner Type",
    "Other College", "Catalog Groupspace Name", "Learner - Name",
)
_DROPPED_LIST = "[" + ", ".join(f"'{h}'" for h in _DROPPED_HEADERS) + "]"

CLEANING_REPORT_SQL = f"""WITH {_LINES},
per AS (SELECT source_file, count(*) AS n, count(last_activity_ts) AS a,
        count(days_on_platform) AS d FROM days2 GROUP BY source_file)
SELECT e.source_file, CAST(len(e.header) AS INTEGER) AS columns_before,
  CAST(len(e.header) - len(list_filter(list_distinct(e.header), lambda x: list_contains({_DROPPED_LIST}, x))) + 2
       AS INTEGER) AS columns_after,
  coalesce(per.n, 0) AS rows, 100.0 * per.a / per.n AS pct_with_activity,
  100.0 * per.d / per.n AS pct_with_days
FROM export_files e LEFT JOIN per ON e.source_file = per.source_file
WHERE e.file_kind = 'transcript'"""

_PROFILE = f"""{_LINES}, {_HOLDERS}, {_FEATURES},
prof AS (
  SELECT f.learner_id, total_courses, max_days, {', '.join('f.' + c for c in _CATS)},
    source, transcript_type, activity_status,
    CAST(CASE WHEN h.learner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS earned, avg_pct
  FROM features f LEFT JOIN holders h ON f.learner_id = h.learner_id)"""

_PROFILE_COLS = ("learner_id", "total_courses", "max_days", *_CATS, "source", "transcript_type",
                 "activity_status", "earned", "avg_pct")

MISSING_VALUE_REPORT_SQL = f"""WITH {_PROFILE},
m AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, "
    + _half_even(f'100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*)') + " AS null_pct FROM prof"
    for c in _PROFILE_COLS)})
SELECT CAST(row_number() OVER (ORDER BY null_pct DESC, column_name) AS INTEGER) AS position,
  column_name, null_pct FROM m WHERE null_pct > 0"""

CLASS_BALANCE_SQL = f"""WITH {_LEARNERS}
SELECT earned_credential, count(*) AS learners,
  count(*) / (SELECT count(*) FROM learners) AS share FROM learners GROUP BY earned_credential"""

NUMERIC_SEPARATION_SQL = f"""WITH {_PROFILE}
{' UNION ALL '.join(
    f"SELECT '{c}' AS feature, earned, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"median(CAST({c} AS DOUBLE)) AS median FROM prof GROUP BY earned"
    for c in ('total_courses', 'max_days', 'avg_pct'))}"""

_RATE_FEATURES = ("learner_type", "delivery_type", "source", "learning_source", "age",
                  "transcript_type", "activity_status", "state")
_RATES = f"""rates AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS feature, {c} AS value, count(*) AS learners, "
    + _half_even('avg(earned) * 100.0') + f" AS credential_rate_pct FROM prof "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 50"
    for c in _RATE_FEATURES)})"""

CATEGORY_CREDENTIAL_RATES_SQL = f"WITH {_PROFILE}, {_RATES} SELECT * FROM rates"

TOP_CATEGORY_RATES_SQL = f"""WITH {_PROFILE}, {_RATES},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY feature
      ORDER BY credential_rate_pct DESC, value ASC) AS INTEGER) AS position FROM rates)
SELECT feature, position, value, learners, credential_rate_pct FROM r WHERE position <= 8"""

_REQUIRED = ("Learner - ID", "Learning activity - ID", "Learner - Type", "Learning Source Name",
             "Delivery Type", "State", "Age At Registration", "User Registration Date",
             "Completion Date", "Learning Last Accessed Date")
_REQUIRED_LIST = "[" + ", ".join(f"'{h}'" for h in _REQUIRED) + "]"

VALIDATE_EXPORT_FILES_SQL = f"""WITH cnt AS (
  SELECT source_file, 'transcript' AS file_kind, count(*) AS n FROM transcript_rows GROUP BY 1
  UNION ALL SELECT source_file, 'upload', count(*) FROM upload_rows GROUP BY 1)
SELECT e.source_file, e.file_kind, e.declared_rows, coalesce(cnt.n, 0) AS actual_rows,
  CASE WHEN e.declared_rows IS NULL THEN NULL ELSE e.declared_rows = coalesce(cnt.n, 0) END AS count_matches,
  list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(e.header, x)) AS missing_required,
  NOT list_contains(e.header, 'Learner - ID') AS rejected
FROM export_files e LEFT JOIN cnt ON e.source_file = cnt.source_file AND e.file_kind = cnt.file_kind"""

_SCORED_PAIRS = f"""{_LEARNERS},
sc AS (
  SELECT 'by_courses' AS scorer, learner_id, earned_credential AS label,
    CAST(total_courses AS DOUBLE) * total_courses
      / (CAST(total_courses AS DOUBLE) * total_courses + 1600.0) AS p FROM learners
  UNION ALL SELECT 'by_days', learner_id, earned_credential,
    time_on_platform / (time_on_platform + 2000.0) FROM learners),
pr AS (SELECT *, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS pred FROM sc),
cm AS (
  SELECT scorer, count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp FROM pr GROUP BY scorer),
bm AS (
  SELECT scorer, CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM cm),
bm2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
        ELSE 2.0 * precision * recall / (precision + recall) END AS f1 FROM bm),
g AS (SELECT scorer, p, count(*) FILTER (WHERE label = 1) AS pos,
      count(*) FILTER (WHERE label = 0) AS neg FROM sc GROUP BY scorer, p),
auc AS (
  SELECT scorer, sum(pos * (coalesce(below, 0) + 0.5 * neg)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY scorer ORDER BY p
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM g) GROUP BY scorer)"""

BINARY_METRICS_BY_SCORER_SQL = f"WITH {_SCORED_PAIRS} SELECT scorer, accuracy, precision, recall, f1 FROM bm2"

ROC_AUC_BY_SCORER_SQL = f"WITH {_SCORED_PAIRS} SELECT scorer, roc_auc FROM auc"

CONFUSION_MATRIX_BY_SCORER_SQL = f"""WITH {_SCORED_PAIRS}
SELECT scorer, 0 AS actual, 0 AS predicted, tn AS learners FROM cm
UNION ALL SELECT scorer, 0, 1, fp FROM cm UNION ALL SELECT scorer, 1, 0, fn FROM cm
UNION ALL SELECT scorer, 1, 1, tp FROM cm"""

CLASSIFICATION_REPORT_BY_SCORER_SQL = f"""WITH {_SCORED_PAIRS},
pc AS (
  SELECT scorer, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS acc FROM cm),
pf AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
  CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM pc)
SELECT scorer, 'No Credential' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM pf
UNION ALL SELECT scorer, 'Earned Credential', p1, r1, f1, s1 FROM pf
UNION ALL SELECT scorer, 'accuracy', NULL, NULL, acc, n FROM pf
UNION ALL SELECT scorer, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM pf
UNION ALL SELECT scorer, 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM pf"""

COMPARE_SCORERS_SQL = f"""WITH {_SCORED_PAIRS}
SELECT bm2.scorer, accuracy, precision, recall, f1, roc_auc FROM bm2 LEFT JOIN auc USING (scorer)"""

BEST_SCORER_BY_F1_SQL = f"""WITH {_SCORED_PAIRS}
SELECT scorer, f1 FROM bm2 ORDER BY f1 DESC, CASE scorer WHEN 'by_courses' THEN 0 ELSE 1 END LIMIT 1"""

ROC_CURVE_BY_SCORER_SQL = f"""WITH {_SCORED_PAIRS},
c AS (
  SELECT scorer, p, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
    row_number() OVER w2 AS idx, count(*) OVER (PARTITION BY scorer) AS m FROM g
  WINDOW w AS (PARTITION BY scorer ORDER BY p DESC ROWS UNBOUNDED PRECEDING),
    w2 AS (PARTITION BY scorer ORDER BY p DESC)),
l AS (
  SELECT *, lag(tps) OVER w3 AS tp_prev, lead(tps) OVER w3 AS tp_next,
    lag(fps) OVER w3 AS fp_prev, lead(fps) OVER w3 AS fp_next FROM c
  WINDOW w3 AS (PARTITION BY scorer ORDER BY p DESC)),
k AS (SELECT * FROM l WHERE NOT (idx > 1 AND idx < m AND tps - tp_prev = tp_next - tps
      AND fps - fp_prev = fp_next - fps)),
tot AS (SELECT scorer, sum(pos) AS npos, sum(neg) AS nneg FROM g GROUP BY scorer)
SELECT scorer, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot
UNION ALL
SELECT k.scorer, CAST(row_number() OVER (PARTITION BY k.scorer ORDER BY p DESC) AS INTEGER),
  p, fps / nullif(nneg, 0), tps / nullif(npos, 0) FROM k JOIN tot ON k.scorer = tot.scorer"""

_CLEANED_TEXT = (
    "learner_id", "learner_type", "activity_id", "activity_title", "activity_duration",
    "delivery_type", "learning_source", "state", "age", "registration_date", "completion_date",
    "last_accessed_date", "source", "transcript_status", "transcript_type", "activity_status",
    "referrer_source", "college", "percent_complete", "enrollment_date",
)

CLEAN_TRANSCRIPT_EXPORTS_SQL = f"""WITH c0 AS (
  SELECT *, {_iso_parts(_iso_normal(_nt('completion_date')))} AS cp,
    {_iso_parts(_iso_normal(_nt('last_accessed_date')))} AS lp,
    {_day_first(_nt('registration_date'))} AS reg FROM transcript_rows),
c1 AS (SELECT *, coalesce({_iso_from_parts('lp')}, {_iso_from_parts('cp')}) AS last_activity_date FROM c0),
c2 AS (SELECT *, {_days('reg', 'last_activity_date')} AS diff FROM c1)
SELECT source_file, line_no, {', '.join(_CLEANED_TEXT)}, last_activity_date,
  CASE WHEN diff >= 0 THEN diff END AS time_on_platform_days FROM c2"""

ENCODE_UPLOAD_CATEGORIES_SQL = f"""WITH {_LEARNERS}, {_UPLOADS},
codes AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS feature, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM learners)" for c in _CATS)}),
long AS ({' UNION ALL '.join(
    f"SELECT learner_id, '{c}' AS feature, {c} AS value FROM uploads" for c in _CATS)})
SELECT l.learner_id, l.feature, l.value, coalesce(c.code, 0) AS code, c.code IS NOT NULL AS seen
FROM long l LEFT JOIN codes c ON l.feature = c.feature AND l.value = c.value"""

CATEGORY_CODES_SQL = f"""WITH {_LEARNERS}
{' UNION ALL '.join(
    f"SELECT '{c}' AS feature, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM learners)" for c in _CATS)}"""

UNSEEN_CATEGORY_VALUES_SQL = ENCODE_UPLOAD_CATEGORIES_SQL.replace(
    "SELECT l.learner_id, l.feature, l.value, coalesce(c.code, 0) AS code, c.code IS NOT NULL AS seen",
    "SELECT l.feature, l.value, count(*) AS learners") + " WHERE c.code IS NULL GROUP BY l.feature, l.value"

FEATURE_VECTORS_SQL = f"""WITH {_LEARNERS},
codes AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS feature, value, row_number() OVER (ORDER BY value) - 1 AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM learners)" for c in _CATS)})
SELECT l.learner_id, [CAST(l.total_courses AS DOUBLE), l.time_on_platform,
  {', '.join(f"CAST((SELECT code FROM codes WHERE feature = '{c}' AND value = l.{c}) AS DOUBLE)" for c in _CATS)}]
  AS features, l.earned_credential AS label
FROM learners l"""

CREDENTIAL_LABELS_SQL = f"""WITH {_LINES}, {_HOLDERS}, {_FEATURES}
SELECT f.learner_id, CAST(CASE WHEN h.learner_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS earned_credential
FROM features f LEFT JOIN holders h ON f.learner_id = h.learner_id"""
