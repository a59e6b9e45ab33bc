-- The coordinates of an entry of a search result; each is null unless it is a numeral.
list_transform(json_extract_string($1, ['$.LATITUDE', '$.LONGITUDE']),
               lambda text: {{as_numeral text}})
