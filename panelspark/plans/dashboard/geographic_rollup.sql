-- uses: county_days, states_by_name
WITH placed AS (
    SELECT unnest(['state', 'division', 'region', 'nation']) AS level, coalesce(region, 'Unassigned') AS own_region,
           coalesce(division, 'Unassigned') AS own_division, state AS own_state, date, cases, deaths, new_cases
    FROM county_days LEFT JOIN states_by_name ON state_name = state
)
SELECT level, if(level <> 'nation', own_region, 'All') AS region,
       if(level IN ('state', 'division'), own_division, 'All') AS division,
       if(level = 'state', own_state, 'All') AS state, date, count(*) AS n_places,
       coalesce(sum(cases), 0)::BIGINT AS cases, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       coalesce(sum(new_cases), 0)::BIGINT AS new_cases
FROM placed
GROUP BY ALL
