-- uses: included_plots
SELECT row_id, concat(zone, ' Zone, Plot: ', plot) AS title, concat('Measurement:    ', katha, ' Katha') AS size_label,
       coalesce(ab, '') AS availability, concat('https://', image) AS image_url,
       concat('Address: Plot ', plot, ', ', road, ', ', zone, ' Zone, Example Estate.') AS address,
       concat('Price:    ', price, ' BDT.') AS price_label, fill_color
FROM included_plots
