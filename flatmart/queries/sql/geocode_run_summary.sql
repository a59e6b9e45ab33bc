FROM (SELECT count(*) AS street_count, count(*) FILTER (geocode_status = 'OK') AS ok_count,
             count(*) FILTER (geocode_status = 'NOT_FOUND') AS not_found_count,
             count(*) FILTER (geocode_status = 'ERROR') AS error_count
      FROM street_locations)
POSITIONAL JOIN
     (SELECT count(*) AS transaction_rows, count(*) - count(geocode_status) AS rows_without_lookup,
             count(*) - count(latitude) AS rows_without_coordinates
      FROM resale_raw LEFT JOIN street_locations USING (street_name))
