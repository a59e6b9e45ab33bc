-- Whether a row has a latitude and a longitude within their ranges.
$1.latitude BETWEEN -90 AND 90 AND $1.longitude BETWEEN -180 AND 180
