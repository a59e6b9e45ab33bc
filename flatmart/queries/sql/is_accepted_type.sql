-- Whether a cleaned flat type is one of the publisher's.
$1 IN ('1 ROOM', '2 ROOM', '3 ROOM', '4 ROOM', '5 ROOM', 'EXECUTIVE',
       'MULTI-GENERATION', 'MULTI GENERATION')
