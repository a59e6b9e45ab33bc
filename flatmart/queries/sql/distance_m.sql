-- The great-circle distance between two rows that have a latitude and a longitude.
2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians($2.latitude - $1.latitude) / 2), 2)
    + cos(radians($1.latitude)) * cos(radians($2.latitude))
      * pow(sin(radians($2.longitude - $1.longitude) / 2), 2))))
