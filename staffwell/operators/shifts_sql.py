"""Reference SQL (DuckDB dialect) for shifts in staffing level: the error of every split is computed from all days."""

from __future__ import annotations

from staffwell.operators.silver_sql import SILVER_STAFFING_SQL

STAFFING_LEVEL_SHIFTS_SQL = f"""
WITH d AS MATERIALIZED (SELECT CCN, WorkDate, Nurse_Hours_Per_Resident_Day AS x FROM ({SILVER_STAFFING_SQL}) s WHERE MDScensus > 0),
split AS (
  SELECT a.CCN, a.WorkDate AS shift_day,
    count(*) FILTER (b.WorkDate < a.WorkDate) AS days_before, count(*) FILTER (b.WorkDate >= a.WorkDate) AS days_after,
    avg(b.x) FILTER (b.WorkDate < a.WorkDate) AS hprd_before, avg(b.x) FILTER (b.WorkDate >= a.WorkDate) AS hprd_after,
    var_pop(b.x) FILTER (b.WorkDate < a.WorkDate) AS var_before, var_pop(b.x) FILTER (b.WorkDate >= a.WorkDate) AS var_after,
    var_pop(b.x) * count(*) AS undivided, min(b.x) < max(b.x) AS varies
  FROM d a JOIN d b ON a.CCN = b.CCN GROUP BY a.CCN, a.WorkDate
),
allowed AS (
  SELECT *, var_before * days_before + var_after * days_after AS error
  FROM split WHERE days_before >= 14 AND days_after >= 14 AND varies
),
near AS (SELECT *, min(error) OVER (PARTITION BY CCN) AS least FROM allowed)
SELECT CCN, shift_day, days_before, days_after, hprd_before, hprd_after
FROM near WHERE error <= least + 1e-9 * undivided
QUALIFY row_number() OVER (PARTITION BY CCN ORDER BY shift_day) = 1
"""
