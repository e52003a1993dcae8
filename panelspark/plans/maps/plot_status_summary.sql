-- uses: included_plots
SELECT map_id, zone, fill_color, count(*) AS n_plots, count(price_number) AS n_priced,
       sum(katha_number) AS total_katha, sum(price_number) AS total_price
FROM included_plots
GROUP BY map_id, zone, fill_color
