FROM {{mart_by_month}}
