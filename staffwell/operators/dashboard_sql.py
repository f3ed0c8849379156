"""Reference SQL (DuckDB dialect) for the dashboard questions."""

from __future__ import annotations

from staffwell.operators.gold_sql import GOLD_MONTHLY_STAFFING_SQL, GOLD_PROVIDER_SQL, half_up, micro


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


STAR_SQL = f"""
SELECT f.*, d.State AS Provider_State, d.Provider_Name, d.City, d.Ownership_Type, d.Certified_Beds
FROM ({GOLD_MONTHLY_STAFFING_SQL}) f JOIN ({GOLD_PROVIDER_SQL}) d ON f.CCN = d.CCN
"""


def detail_sql(state: str | None = None, provider_name: str | None = None) -> str:
    where = ["TRUE"]
    if state is not None:
        where.append(f"State = {_quote(state)}")
    if provider_name is not None:
        where.append(f"Provider_Name = {_quote(provider_name)}")
    return f"""
SELECT CCN, Provider_Name, State, City, Ownership_Type, Certified_Beds, Year_Month,
  Avg_Daily_Census, Total_Nurse_Hours, Total_RN_Hours, Total_LPN_Hours, Total_CNA_Hours,
  Total_Contract_Hours, Monthly_HPRD, Contractor_Hour_Pct
FROM ({STAR_SQL}) s WHERE {' AND '.join(where)}
"""


STAFFING_DETAIL_SQL = detail_sql()


def kpi_summary_sql(state=None, provider_name=None) -> str:
    return f"""
SELECT sum(Total_Nurse_Hours) AS Total_Nurse_Hours, avg(Avg_Daily_Census) AS Avg_Daily_Census,
  avg(Monthly_HPRD) AS Avg_HPRD, avg(Contractor_Hour_Pct) AS Avg_Contractor_Pct
FROM ({detail_sql(state, provider_name)}) d HAVING count(*) > 0
"""


KPI_SUMMARY_SQL = kpi_summary_sql()

HPRD_TREND_SQL = f"""
SELECT Year_Month, avg(Monthly_HPRD) AS Monthly_HPRD FROM ({STAFFING_DETAIL_SQL}) d
GROUP BY Year_Month ORDER BY Year_Month
"""

HOURS_MIX_SQL = f"""
SELECT Year_Month, sum(Total_RN_Hours) AS Total_RN_Hours, sum(Total_LPN_Hours) AS Total_LPN_Hours,
  sum(Total_CNA_Hours) AS Total_CNA_Hours, sum(Total_Contract_Hours) AS Total_Contract_Hours
FROM ({STAFFING_DETAIL_SQL}) d GROUP BY Year_Month ORDER BY Year_Month
"""

CONTRACTOR_SHARE_SERIES_SQL = f"SELECT Year_Month, Contractor_Hour_Pct FROM ({STAFFING_DETAIL_SQL}) d"

FACILITY_CONTRACTOR_MEANS_SQL = f"""
SELECT Provider_Name, State, Ownership_Type,
  avg(Contractor_Hour_Pct) AS Contractor_Hour_Pct, avg(Monthly_HPRD) AS Monthly_HPRD
FROM ({STAFFING_DETAIL_SQL}) d
WHERE Provider_Name IS NOT NULL AND State IS NOT NULL AND Ownership_Type IS NOT NULL
GROUP BY Provider_Name, State, Ownership_Type
"""

TOP_CONTRACTOR_SHARE_SQL = f"""
SELECT * FROM ({FACILITY_CONTRACTOR_MEANS_SQL}) m
ORDER BY Contractor_Hour_Pct DESC, Provider_Name, State, Ownership_Type LIMIT 10
"""

OCCUPANCY_VS_HPRD_SQL = f"""
SELECT Provider_Name, State, Year_Month, Avg_Daily_Census, Certified_Beds,
  {half_up(micro('Avg_Daily_Census'), 'CAST(Certified_Beds AS HUGEINT) * 1000000', scale=100)} AS Occupancy_Rate_Pct,
  Monthly_HPRD, Contractor_Hour_Pct
FROM ({STAR_SQL}) s WHERE Certified_Beds > 0
ORDER BY Occupancy_Rate_Pct DESC, Provider_Name, State, Year_Month
"""

FACILITY_CONTRACT_HOURS_SQL = f"""
SELECT Provider_Name, Provider_State AS State, City, Ownership_Type,
  {half_up('sum(' + micro('Total_Contract_Hours') + ')', '1000000')} AS Total_Contract_Hours,
  {half_up('sum(' + micro('Contractor_Hour_Pct') + ')', 'count(*) * 1000000')} AS Avg_Contractor_Pct
FROM ({STAR_SQL}) s GROUP BY Provider_Name, Provider_State, City, Ownership_Type
"""

TOP_CONTRACT_HOURS_SQL = f"""
SELECT * FROM ({FACILITY_CONTRACT_HOURS_SQL}) t
ORDER BY Total_Contract_Hours DESC, Provider_Name ASC NULLS LAST, State ASC NULLS LAST,
  City ASC NULLS LAST, Ownership_Type ASC NULLS LAST
LIMIT 10
"""

STATE_OWNERSHIP_SUMMARY_SQL = f"""
SELECT Provider_State AS State, Ownership_Type, count(DISTINCT CCN) AS Facility_Count,
  {half_up('sum(' + micro('Avg_Daily_Census') + ')', 'count(*) * 1000000', places=1)} AS Avg_Daily_Census,
  {half_up('sum(' + micro('Monthly_HPRD') + ')', 'count(*) * 1000000')} AS Avg_State_HPRD,
  {half_up('sum(' + micro('Contractor_Hour_Pct') + ')', 'count(*) * 1000000')} AS Avg_Contractor_Share_Pct
FROM ({STAR_SQL}) s GROUP BY Provider_State, Ownership_Type
ORDER BY State ASC NULLS LAST, Avg_State_HPRD DESC, Ownership_Type ASC NULLS LAST
"""

STATE_LIST_SQL = f"SELECT DISTINCT State FROM ({GOLD_PROVIDER_SQL}) d ORDER BY State ASC NULLS LAST"


def facility_list_sql(state: str | None = None) -> str:
    where = "TRUE" if state is None else f"State = {_quote(state)}"
    return (
        f"SELECT CCN, Provider_Name FROM ({GOLD_PROVIDER_SQL}) d WHERE {where} "
        "ORDER BY Provider_Name ASC NULLS LAST, CCN"
    )


FACILITY_LIST_SQL = facility_list_sql()


DASHBOARD_CUBE_SQL = f"""
SELECT grouping(State) = 1 AS all_states, grouping(Year_Month) = 1 AS all_months, State, Year_Month, count(DISTINCT CCN) AS facilities,
  sum(Total_Nurse_Hours) AS Total_Nurse_Hours, sum(Total_RN_Hours) AS Total_RN_Hours, sum(Total_LPN_Hours) AS Total_LPN_Hours,
  sum(Total_CNA_Hours) AS Total_CNA_Hours, sum(Total_Contract_Hours) AS Total_Contract_Hours,
  avg(Avg_Daily_Census) AS Avg_Daily_Census, avg(Monthly_HPRD) AS Avg_HPRD, avg(Contractor_Hour_Pct) AS Avg_Contractor_Pct
FROM ({STAR_SQL}) d GROUP BY CUBE (State, Year_Month) HAVING count(*) > 0
"""
