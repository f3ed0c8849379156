"""Reference SQL (DuckDB dialect) for citation, facility and feed analytics."""

from __future__ import annotations

from staffwell import schema as S
from staffwell.operators.dashboard_sql import STAR_SQL
from staffwell.operators.gold_sql import GOLD_MONTHLY_STAFFING_SQL, GOLD_PROVIDER_SQL
from staffwell.operators.silver_sql import (
    PROVIDER_CANDIDATES_SQL,
    SILVER_CITATIONS_SQL,
    SILVER_STAFFING_SQL,
    compact_date,
    is_num,
    iso_date,
    padded,
    scrub,
)
from staffwell.operators.staffing_sql import FACILITY_STAFFING_PROFILE_SQL

C = f"({SILVER_CITATIONS_SQL})"
FACT = f"({GOLD_MONTHLY_STAFFING_SQL})"
DIM = f"({GOLD_PROVIDER_SQL})"

CITATIONS_PER_FACILITY_SQL = f"""
SELECT CCN, count(*) AS citations,
  count(*) FILTER (WHERE upper(Is_Standard_Deficiency) = 'Y') AS standard,
  count(*) FILTER (WHERE upper(Is_Complaint_Deficiency) = 'Y') AS complaint,
  count(DISTINCT Survey_Date) AS surveys, max(Survey_Date) AS latest_survey
FROM {C} c GROUP BY CCN
"""

CITATION_SEVERITY_BY_STATE_SQL = f"""
SELECT d.State, c.Scope_Severity_Code, count(*) AS citations, count(DISTINCT c.CCN) AS facilities
FROM {C} c JOIN {DIM} d ON c.CCN = d.CCN GROUP BY d.State, c.Scope_Severity_Code
"""

TOP_DEFICIENCY_TAGS_SQL = f"""
SELECT Deficiency_Tag_Number, count(*) AS citations, count(DISTINCT CCN) AS facilities
FROM {C} c WHERE Deficiency_Tag_Number IS NOT NULL GROUP BY Deficiency_Tag_Number
ORDER BY citations DESC, Deficiency_Tag_Number LIMIT 20
"""

REPEAT_DEFICIENCY_TAGS_SQL = f"""
SELECT CCN, Deficiency_Tag_Number, count(DISTINCT Inspection_Cycle) AS cycles, count(*) AS citations,
  min(Inspection_Cycle) AS latest_cycle
FROM {C} c WHERE Deficiency_Tag_Number IS NOT NULL AND Inspection_Cycle IS NOT NULL
GROUP BY CCN, Deficiency_Tag_Number HAVING count(DISTINCT Inspection_Cycle) >= 2
"""

CITATION_CATEGORY_BY_CYCLE_SQL = f"""
SELECT Deficiency_Category, Inspection_Cycle, count(*) AS citations, count(DISTINCT CCN) AS facilities
FROM {C} c GROUP BY Deficiency_Category, Inspection_Cycle
"""


def citation_keyword_search_sql(phrase: str) -> str:
    q = phrase.replace("'", "''")
    return (
        f"SELECT CCN, Survey_Date, Deficiency_Tag_Number, Deficiency_Description FROM {C} c "
        f"WHERE contains(lower(Deficiency_Description), lower('{q}'))"
    )


CITATIONS_VS_STAFFING_SQL = f"""
SELECT p.CCN, p.hprd, p.contractor_pct, coalesce(n.citations, 0) AS citations
FROM ({FACILITY_STAFFING_PROFILE_SQL}) p
LEFT JOIN (SELECT CCN, count(*) AS citations FROM {C} c GROUP BY CCN) n ON p.CCN = n.CCN
"""

ORPHAN_STAFFING_FACILITIES_SQL = f"""
SELECT CCN, count(*) AS fact_rows, sum(Total_Nurse_Hours) AS Total_Nurse_Hours
FROM {FACT} f WHERE CCN NOT IN (SELECT CCN FROM {DIM} d) GROUP BY CCN
"""

STATE_MISMATCH_FACILITIES_SQL = f"""
SELECT CCN, State AS fact_state, Provider_State AS provider_state, count(*) AS months
FROM ({STAR_SQL}) s WHERE State IS DISTINCT FROM Provider_State
GROUP BY CCN, State, Provider_State
"""

SILVER_GOLD_RECONCILIATION_SQL = f"""
WITH s AS (SELECT State, count(*) AS silver_days, sum(Total_Nurse_Hours) AS silver_nurse_hours,
             sum(Total_Contract_Hours) AS silver_contract_hours FROM ({SILVER_STAFFING_SQL}) x GROUP BY State),
g AS (SELECT State, count(*) AS gold_facility_months, sum(Total_Nurse_Hours) AS gold_nurse_hours,
             sum(Total_Contract_Hours) AS gold_contract_hours FROM {FACT} f GROUP BY State)
SELECT s.State, silver_days, silver_nurse_hours, silver_contract_hours, coalesce(gold_facility_months, 0),
  gold_nurse_hours, gold_contract_hours
FROM s LEFT JOIN g ON s.State IS NOT DISTINCT FROM g.State
"""

TURNOVER_VS_CONTRACTOR_SHARE_SQL = f"""
SELECT CAST(20 * floor(d.Total_Nursing_Turnover_Pct / 20) AS INTEGER) AS band_start, count(*) AS facilities,
  avg(p.contractor_pct) AS mean_contractor_pct, avg(p.hprd) AS mean_hprd
FROM ({FACILITY_STAFFING_PROFILE_SQL}) p JOIN {DIM} d ON p.CCN = d.CCN GROUP BY 1
"""

OCCUPANCY_ROWS_SQL = f"""
SELECT *, (CASE WHEN occ_whole IS NULL THEN 0.0 ELSE occ_whole / 100.0 END) AS Occupancy_Rate_Pct FROM (
  SELECT *, (2 * CAST(CAST(Avg_Daily_Census AS DECIMAL(18,6)) * 1000000 AS HUGEINT) * 10000
            + CAST(Certified_Beds AS HUGEINT) * 1000000) // (2 * CAST(Certified_Beds AS HUGEINT) * 1000000) AS occ_whole
  FROM ({STAR_SQL}) s WHERE Certified_Beds > 0)
"""

OCCUPANCY_HPRD_CORRELATION_SQL = f"""
SELECT Provider_State AS State, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(Occupancy_Rate_Pct) > 0 AND var_pop(Monthly_HPRD) > 0
       THEN covar_pop(Occupancy_Rate_Pct, Monthly_HPRD) / sqrt(var_pop(Occupancy_Rate_Pct) * var_pop(Monthly_HPRD)) END AS pearson_r
FROM ({OCCUPANCY_ROWS_SQL}) o GROUP BY Provider_State
"""

DUPLICATE_STAFFING_DAYS_SQL = f"""
WITH raw AS (
  SELECT {padded('PROVNUM', 6)} AS k_ccn, {compact_date('WorkDate')} AS k_day, *
  FROM nurse_staffing_daily
  WHERE NOT (PROVNUM IS NULL OR trim(PROVNUM, ' ') = '')
    AND {compact_date('WorkDate')} IS NOT NULL
    AND {is_num('MDScensus')} AND NOT (TRY_CAST(trim(MDScensus, ' ') AS DOUBLE) < 0)
)
SELECT k_ccn AS CCN, k_day AS WorkDate, count(*) AS copies,
  count(DISTINCT ({', '.join(S.STAFFING_COLUMNS)})) AS versions,
  count(*) - 1 AS discarded
FROM raw GROUP BY k_ccn, k_day HAVING count(*) >= 2
"""

PROVIDER_DUPLICATES_SQL = f"""
SELECT CCN, count(*) AS copies, count(DISTINCT ({', '.join(S.PROVIDER_COLUMNS)})) AS versions
FROM ({PROVIDER_CANDIDATES_SQL}) p GROUP BY CCN HAVING count(*) >= 2
"""

CCN_NORMALIZE_SQL = f"""
WITH k AS (
  SELECT PROVNUM AS raw_key, 0 AS feed FROM nurse_staffing_daily
  UNION ALL SELECT {S.PROVIDER_KEY}, 1 FROM provider_info
  UNION ALL SELECT {S.CITATION_KEY}, 2 FROM health_citations)
SELECT raw_key, {padded('raw_key', 6)} AS ccn,
  count(*) FILTER (WHERE feed = 0) AS staffing_rows,
  count(*) FILTER (WHERE feed = 1) AS provider_rows,
  count(*) FILTER (WHERE feed = 2) AS citation_rows
FROM k WHERE raw_key IS NOT NULL GROUP BY raw_key
"""


def _profile_sql(table: str, columns: list[str], numeric: tuple[str, ...], dates: dict[str, str]) -> str:
    parts = []
    for c in columns:
        v = f'CAST("{c}" AS VARCHAR)'
        if c in numeric:
            ok = is_num(v)
        elif c in dates:
            ok = f"({compact_date(v) if dates[c] == 'compact' else iso_date(v)} IS NOT NULL)"
        else:
            ok = None
        bad = "0" if ok is None else f"count(*) FILTER (WHERE {v} IS NOT NULL AND trim({v}, ' ') <> '' AND NOT {ok})"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {v} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE trim({v}, ' ') = '') AS blanks, CAST({bad} AS BIGINT) AS bad FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def feed_profile_sql(columns: dict[str, list[str]]) -> str:
    """Profile SQL for the given feed tables and their columns."""
    from staffwell.operators.profiling import NUMERIC_RULE_COLUMNS

    dates = {"nurse_staffing_daily": {"WorkDate": "compact"}, "health_citations": {"Survey_Date": "iso"}}
    return "\nUNION ALL\n".join(
        _profile_sql(t, cols, NUMERIC_RULE_COLUMNS.get(t, ()), dates.get(t, {})) for t, cols in columns.items()
    )


FEED_PROFILE_SQL = feed_profile_sql(
    {
        "nurse_staffing_daily": list(S.STAFFING_COLUMNS),
        "provider_info": list(S.PROVIDER_FEED_COLUMNS),
        "health_citations": list(S.CITATION_FEED_COLUMNS),
    }
)

CITATION_SURVEY_TYPES_SQL = f"""
SELECT {scrub('State')} AS State, {scrub('Survey_Type')} AS Survey_Type, count(*) AS citations,
  count(DISTINCT {padded(scrub('CMS_Certification_Number_CCN'), 6)}) AS facilities
FROM health_citations WHERE {padded(scrub('CMS_Certification_Number_CCN'), 6)} IS NOT NULL GROUP BY 1, 2
"""
