"""Reference SQL (DuckDB dialect) for the staffing analytics."""

from __future__ import annotations

from staffwell.operators.gold_sql import GOLD_MONTHLY_STAFFING_SQL, GOLD_PROVIDER_SQL
from staffwell.operators.silver_sql import SILVER_STAFFING_SQL

S = f"({SILVER_STAFFING_SQL})"
FACT = f"({GOLD_MONTHLY_STAFFING_SQL})"
YM = "strftime(WorkDate, '%Y-%m')"


def ratio(n: str, d: str, scale: str = "") -> str:
    return f"(CASE WHEN {d} > 0 THEN {scale}{n} / {d} ELSE 0.0 END)"


def ratio_or_null(n: str, d: str) -> str:
    return f"(CASE WHEN {d} > 0 THEN {n} / {d} END)"


HPRD = ratio("sum(Total_Nurse_Hours)", "sum(MDScensus)")
CTR = ratio("sum(Total_Contract_Hours)", "sum(Total_Nurse_Hours)", "100.0 * ")

STATE_MONTHLY_HPRD_SQL = f"""
SELECT State, {YM} AS Year_Month, count(DISTINCT CCN) AS facilities, count(*) AS days,
  sum(MDScensus) AS census_days, sum(Total_Nurse_Hours) AS nurse_hours, {HPRD} AS hprd, {CTR} AS contractor_pct
FROM {S} s GROUP BY ALL
"""

OWNERSHIP_MONTHLY_HPRD_SQL = f"""
SELECT d.Ownership_Type, {YM} AS Year_Month, count(DISTINCT s.CCN) AS facilities, count(*) AS days,
  {HPRD} AS hprd, {CTR} AS contractor_pct
FROM {S} s JOIN ({GOLD_PROVIDER_SQL}) d ON s.CCN = d.CCN GROUP BY ALL
"""

NATIONAL_MONTHLY_STAFFING_SQL = f"""
SELECT {YM} AS Year_Month, count(DISTINCT CCN) AS facilities, count(*) AS days, avg(MDScensus) AS avg_census,
  {HPRD} AS hprd, {ratio('sum(Hrs_RN)', 'sum(MDScensus)')} AS rn_hprd, {CTR} AS contractor_pct
FROM {S} s GROUP BY ALL
"""

STAFFING_BY_COUNTY_SQL = f"""
SELECT State, COUNTY_FIPS, {YM} AS Year_Month, count(DISTINCT CCN) AS facilities, {HPRD} AS hprd, {CTR} AS contractor_pct
FROM {S} s GROUP BY ALL
"""

CONTRACTOR_RELIANCE_BY_ROLE_SQL = f"""
SELECT State, {YM} AS Year_Month,
  {ratio('sum(Hrs_RN_ctr)', 'sum(Hrs_RN)', '100.0 * ')} AS rn_ctr_pct,
  {ratio('sum(Hrs_LPN_ctr)', 'sum(Hrs_LPN)', '100.0 * ')} AS lpn_ctr_pct,
  {ratio('sum(Hrs_CNA_ctr)', 'sum(Hrs_CNA)', '100.0 * ')} AS cna_ctr_pct
FROM {S} s GROUP BY ALL
"""

HOURS_COMPONENT_MISMATCH_SQL = " UNION ALL ".join(
    f"SELECT CCN, WorkDate, '{r}' AS role, Hrs_{r} AS total, Hrs_{r}_emp AS emp, Hrs_{r}_ctr AS ctr "
    f"FROM {S} s WHERE abs(Hrs_{r} - (Hrs_{r}_emp + Hrs_{r}_ctr)) > 0.01"
    for r in ("RN", "LPN", "CNA")
)

FACILITY_STAFFING_PROFILE_SQL = f"""
SELECT CCN, min(WorkDate) AS first_day, max(WorkDate) AS last_day, count(*) AS days, avg(MDScensus) AS avg_census,
  {HPRD} AS hprd, {ratio('sum(Hrs_RN)', 'sum(Total_Nurse_Hours)', '100.0 * ')} AS rn_share_pct, {CTR} AS contractor_pct
FROM {S} s GROUP BY CCN
"""

FACILITY_QUARTER_STAFFING_SQL = f"""
SELECT CCN, State, CAST(year(WorkDate) AS VARCHAR) || 'Q' || CAST(quarter(WorkDate) AS VARCHAR) AS quarter,
  count(*) AS days, avg(MDScensus) AS avg_census, sum(Total_Nurse_Hours) AS nurse_hours,
  sum(Total_Contract_Hours) AS contract_hours, {HPRD} AS hprd, {CTR} AS contractor_pct
FROM {S} s GROUP BY ALL
"""

_WE = "dayofweek(WorkDate) IN (0, 6)"
WEEKEND_WEEKDAY_HPRD_SQL = f"""
SELECT CCN, weekday_days, weekend_days, wd AS weekday_hprd, we AS weekend_hprd, wd - we AS gap FROM (
  SELECT CCN,
    count(*) FILTER (WHERE NOT {_WE}) AS weekday_days,
    count(*) FILTER (WHERE {_WE}) AS weekend_days,
    {ratio_or_null(f'sum(Total_Nurse_Hours) FILTER (WHERE NOT {_WE})', f'sum(MDScensus) FILTER (WHERE NOT {_WE})')} AS wd,
    {ratio_or_null(f'sum(Total_Nurse_Hours) FILTER (WHERE {_WE})', f'sum(MDScensus) FILTER (WHERE {_WE})')} AS we
  FROM {S} s GROUP BY CCN)
"""


def low_hprd_days_sql(threshold: float) -> str:
    return (
        f"SELECT CCN, WorkDate, State, MDScensus, Total_Nurse_Hours, Nurse_Hours_Per_Resident_Day FROM {S} s "
        f"WHERE MDScensus > 0 AND Nurse_Hours_Per_Resident_Day < {float(threshold)!r}"
    )


FACILITY_REPORTING_GAPS_SQL = f"""
SELECT CCN, {YM} AS Year_Month, count(DISTINCT WorkDate) AS days_reported,
  CAST(day(last_day(min(WorkDate))) AS INTEGER) AS days_in_month,
  day(last_day(min(WorkDate))) - count(DISTINCT WorkDate) AS missing_days
FROM {S} s GROUP BY ALL
"""

ROLLING_7DAY_HPRD_SQL = f"""
SELECT CCN, WorkDate,
  count(*) OVER w AS days_in_window,
  {ratio_or_null('sum(Total_Nurse_Hours) OVER w', 'sum(MDScensus) OVER w')} AS hprd_7d
FROM {S} s
WINDOW w AS (PARTITION BY CCN ORDER BY date_diff('day', DATE '1970-01-01', WorkDate)
             RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

HPRD_MONTH_OVER_MONTH_SQL = f"""
SELECT f.CCN, f.State, f.Year_Month, f.Monthly_HPRD, p.Monthly_HPRD AS prev_hprd, f.Monthly_HPRD - p.Monthly_HPRD AS change
FROM {FACT} f LEFT JOIN {FACT} p
  ON f.CCN = p.CCN AND f.State IS NOT DISTINCT FROM p.State
 AND p.Year_Month = strftime(CAST(f.Year_Month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

HPRD_RANK_IN_STATE_SQL = f"""
SELECT CCN, State, Year_Month, Monthly_HPRD,
  CAST(rank() OVER (PARTITION BY State, Year_Month ORDER BY Monthly_HPRD DESC) AS INTEGER) AS hprd_rank,
  count(*) OVER (PARTITION BY State, Year_Month) AS peers
FROM {FACT} f
"""

HPRD_QUANTILES_BY_STATE_SQL = f"""
SELECT State, count(*) AS n,
  quantile_cont(Monthly_HPRD, 0.1) AS p10, quantile_cont(Monthly_HPRD, 0.5) AS p50, quantile_cont(Monthly_HPRD, 0.9) AS p90
FROM {FACT} f GROUP BY State
"""
