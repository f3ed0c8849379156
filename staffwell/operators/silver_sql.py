"""Reference SQL (DuckDB dialect) for validation and the silver tables.

These statements restate what the silver operators return, over the raw feed
tables registered as views under their own names. Tests run them in DuckDB and
compare with the Spark results; they are not used by the engine itself.
"""

from __future__ import annotations

from staffwell import schema as S

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def num(x: str) -> str:
    """SQL for a text value as double when it is a finite decimal literal."""
    return f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{NUMBER_RE}') THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END)"


def is_num(x: str) -> str:
    return f"coalesce(regexp_full_match(trim({x}, ' '), '{NUMBER_RE}'), false)"


def compact_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


def iso_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def padded(x: str, width: int) -> str:
    t = f"trim(CAST({x} AS VARCHAR), ' ')"
    return f"(CASE WHEN {t} = '' THEN NULL WHEN length({t}) >= {width} THEN left({t}, {width}) ELSE lpad({t}, {width}, '0') END)"


def scrub(x: str) -> str:
    return f"trim(replace({x}, '\"', ''), ' ')"


def int_part(x: str) -> str:
    return f"TRY_CAST(trunc({num(x)}) AS INTEGER)"


STAFFING_VALIDATION_SQL = f"""
SELECT *,
  CASE
    WHEN PROVNUM IS NULL OR trim(PROVNUM, ' ') = '' THEN '{S.MISSING_PROVIDER_NUM}'
    WHEN {compact_date('WorkDate')} IS NULL THEN '{S.INVALID_WORK_DATE}'
    WHEN NOT {is_num('MDScensus')} OR {num('MDScensus')} < 0 THEN '{S.INVALID_CENSUS_VALUE}'
  END AS quarantine_reason
FROM nurse_staffing_daily
"""


def _typed_staffing_columns() -> str:
    cols = []
    for c in S.STAFFING_COLUMNS:
        if c == "STATE":
            cols.append("trim(STATE, ' ') AS State")
        elif c == "WorkDate":
            cols.append(f"{compact_date('WorkDate')} AS WorkDate")
        elif c == "MDScensus":
            cols.append(f"{num('MDScensus')} AS MDScensus")
        elif c in S.TYPED_HOURS:
            cols.append(f"coalesce({num(c)}, 0.0) AS {c}")
        else:
            cols.append(c)
    cols.append(f"{padded('PROVNUM', 6)} AS CCN")
    return ",\n  ".join(cols)


def _survivor_order() -> str:
    first = ["State", "MDScensus", *S.TYPED_HOURS]
    rest = [("State" if c == "STATE" else c) for c in S.STAFFING_COLUMNS]
    rest = [c for c in rest if c not in first and c != "WorkDate"]
    return ", ".join(f"{c} ASC NULLS LAST" for c in first + rest)


_SILVER_OUTPUT = ", ".join(
    [("State" if c == "STATE" else c) for c in S.STAFFING_COLUMNS]
    + ["CCN", "Total_Nurse_Hours", "Total_Contract_Hours", "Nurse_Hours_Per_Resident_Day"]
)

SILVER_STAFFING_CANDIDATES_SQL = f"""
WITH v AS ({STAFFING_VALIDATION_SQL}),
typed AS (
  SELECT
  {_typed_staffing_columns()}
  FROM v WHERE quarantine_reason IS NULL
)
SELECT *, Hrs_RN + Hrs_LPN + Hrs_CNA AS Total_Nurse_Hours,
  Hrs_RN_ctr + Hrs_LPN_ctr + Hrs_CNA_ctr AS Total_Contract_Hours,
  CASE WHEN MDScensus > 0 THEN (Hrs_RN + Hrs_LPN + Hrs_CNA) / MDScensus ELSE 0.0 END AS Nurse_Hours_Per_Resident_Day
FROM typed
"""

SILVER_STAFFING_SQL = f"""
SELECT {_SILVER_OUTPUT} FROM (
  SELECT *, row_number() OVER (PARTITION BY CCN, WorkDate ORDER BY {_survivor_order()}) AS rn
  FROM ({SILVER_STAFFING_CANDIDATES_SQL}) c
) WHERE rn = 1
"""

STAFFING_QUARANTINE_ROWS_SQL = f"SELECT * FROM ({STAFFING_VALIDATION_SQL}) WHERE quarantine_reason IS NOT NULL"


def staffing_quarantine_sql(run_time: str) -> str:
    """Rejected rows as quarantined at `run_time` (a UTC 'yyyy-MM-dd HH:mm:ss' text)."""
    return f"SELECT *, TIMESTAMP '{run_time}' AS quarantined_at FROM ({STAFFING_QUARANTINE_ROWS_SQL})"

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT quarantine_reason, count(*) AS rows,
  100.0 * count(*) / (SELECT count(*) FROM nurse_staffing_daily) AS pct_of_input
FROM ({STAFFING_VALIDATION_SQL}) WHERE quarantine_reason IS NOT NULL
GROUP BY quarantine_reason
"""

PROVIDER_CANDIDATES_SQL = f"""
SELECT
  {padded(scrub('CMS_Certification_Number_CCN'), 6)} AS CCN,
  {scrub('Provider_Name')} AS Provider_Name,
  {scrub('City_Town')} AS City,
  {scrub('State')} AS State,
  CASE WHEN length({scrub('ZIP_Code')}) >= 5 THEN left({scrub('ZIP_Code')}, 5)
       ELSE lpad({scrub('ZIP_Code')}, 5, '0') END AS ZIP_Code,
  {scrub('County_Parish')} AS County,
  {scrub('Ownership_Type')} AS Ownership_Type,
  coalesce({int_part(scrub('Number_of_Certified_Beds'))}, 0) AS Certified_Beds,
  {num(scrub('Total_nursing_staff_turnover'))} AS Total_Nursing_Turnover_Pct,
  {num(scrub('Registered_Nurse_turnover'))} AS RN_Turnover_Pct,
  {num(scrub('Latitude'))} AS Latitude,
  {num(scrub('Longitude'))} AS Longitude
FROM provider_info
WHERE {padded(scrub('CMS_Certification_Number_CCN'), 6)} IS NOT NULL
"""

_PROVIDER_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in S.PROVIDER_COLUMNS[1:])

SILVER_PROVIDER_SQL = f"""
SELECT {', '.join(S.PROVIDER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY CCN ORDER BY {_PROVIDER_ORDER}) AS rn
  FROM ({PROVIDER_CANDIDATES_SQL}) p
) WHERE rn = 1
"""

SILVER_CITATIONS_SQL = f"""
SELECT
  {padded(scrub('CMS_Certification_Number_CCN'), 6)} AS CCN,
  {iso_date(scrub('Survey_Date'))} AS Survey_Date,
  {int_part(scrub('Deficiency_Tag_Number'))} AS Deficiency_Tag_Number,
  {scrub('Scope_Severity_Code')} AS Scope_Severity_Code,
  {scrub('Deficiency_Description')} AS Deficiency_Description,
  {scrub('Deficiency_Category')} AS Deficiency_Category,
  {int_part(scrub('Inspection_Cycle'))} AS Inspection_Cycle,
  {scrub('Standard_Deficiency')} AS Is_Standard_Deficiency,
  {scrub('Complaint_Deficiency')} AS Is_Complaint_Deficiency
FROM health_citations
WHERE {padded(scrub('CMS_Certification_Number_CCN'), 6)} IS NOT NULL
"""

SCRUB_STRINGS_SQL = "SELECT " + ", ".join(f"{scrub(c)} AS {c}" for c in S.PROVIDER_FEED_COLUMNS) + " FROM provider_info"
