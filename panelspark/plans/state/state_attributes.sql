-- uses: state_days, states_by_code
SELECT state_abb, coalesce(state_name, state_abb) AS state, region, division, tile_row, tile_column,
       votes_dem, votes_gop, votes_total,
       CASE WHEN votes_dem > votes_gop THEN 'Blue' WHEN votes_dem <= votes_gop THEN 'Red' END AS result2016,
       if(contains(state, 'Maine'), 'democrat', party) AS party
FROM (SELECT DISTINCT state_abb FROM state_days) LEFT JOIN states_by_code ON state_code = state_abb
