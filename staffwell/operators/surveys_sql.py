"""Reference SQL (DuckDB dialect) for staffing before surveys: each survey is joined with the days in its window."""

from __future__ import annotations

from staffwell.operators.silver_sql import SILVER_CITATIONS_SQL, SILVER_STAFFING_SQL

STAFFING_BEFORE_SURVEY_SQL = f"""
WITH d AS ({SILVER_STAFFING_SQL}),
v AS (
  SELECT CCN, Survey_Date, count(*) AS citations, max(Scope_Severity_Code) AS worst_severity
  FROM ({SILVER_CITATIONS_SQL}) c WHERE Survey_Date IS NOT NULL GROUP BY ALL
),
u AS (SELECT CCN, CASE WHEN sum(MDScensus) > 0 THEN sum(Total_Nurse_Hours) / sum(MDScensus) ELSE 0.0 END AS hprd_usual FROM d GROUP BY ALL)
SELECT v.CCN, v.Survey_Date, v.citations, v.worst_severity, count(*) AS days,
  CASE WHEN sum(d.MDScensus) > 0 THEN sum(d.Total_Nurse_Hours) / sum(d.MDScensus) ELSE 0.0 END AS hprd_before,
  any_value(u.hprd_usual) AS hprd_usual
FROM v JOIN d ON d.CCN = v.CCN AND d.WorkDate >= v.Survey_Date - 30 AND d.WorkDate < v.Survey_Date JOIN u ON u.CCN = v.CCN
GROUP BY v.CCN, v.Survey_Date, v.citations, v.worst_severity
"""
