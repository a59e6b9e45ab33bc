WITH ranking AS MATERIALIZED {{town_growth_ranking}}
SELECT town, flat_type, end_median, growth_ratio
FROM ranking r
WHERE NOT EXISTS (
    FROM ranking o
    WHERE o.flat_type = r.flat_type AND o.end_median <= r.end_median
      AND o.growth_ratio >= r.growth_ratio
      AND (o.end_median < r.end_median OR o.growth_ratio > r.growth_ratio))
