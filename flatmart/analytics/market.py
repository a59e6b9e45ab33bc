"""Town growth and affordability rankings, market segmentation, and price premiums."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.numeric import round_down_to
from flatmart.models.features import PEER_GROUP, SALE_COLUMNS, with_sale_year
from flatmart.models.marts import SERIES_KEYS
from flatmart.operators.joins import join_lookup
from flatmart.operators.quantiles import MEDIAN, exact_median, large_group_quantiles
from flatmart.operators.reuse import stack_columns

MIN_SALES_PER_YEAR = 5
PRICE_BAND_WIDTH = 100_000
TOP_PRICE_BAND = 1_000_000
STOREYS_PER_BAND, LEASE_YEARS_PER_BAND = 5, 10
TOP_SALES = 5


def growth_ranking(
    sales: DataFrame, base_year: int, end_year: int, min_sales: int = MIN_SALES_PER_YEAR
) -> DataFrame:
    """Rank towns within each flat type by growth in median price per square metre."""
    if end_year <= base_year:
        raise ValueError("the end year must lie after the base year")
    years = {"base": base_year, "end": end_year}
    filtered = with_sale_year(sales).filter(F.col("sale_year").isin(*years.values()))
    medians = exact_median(
        filtered, PEER_GROUP, "price_per_sqm", "median", count="count"
    )
    agg_exprs = [
        F.expr(f"max(if(sale_year = {year}, {metric}, NULL)) AS {prefix}_{metric}")
        for metric in ("count", "median")
        for prefix, year in years.items()
    ]
    # Each window partition has only one row per town.
    growth_window = Window.partitionBy("flat_type").orderBy(F.desc("growth_ratio"))
    return (
        medians.groupBy(*SERIES_KEYS)
        .agg(*agg_exprs)
        .filter(f"base_count >= {min_sales} AND end_count >= {min_sales}")
        .withColumn("growth_ratio", F.try_divide("end_median", "base_median"))
        .withColumn("annual_factor", F.pow("growth_ratio", 1 / (end_year - base_year)))
        .withColumn("growth_rank", F.rank().over(growth_window).cast("long"))
    )


def pareto_optimal_towns(ranking: DataFrame) -> DataFrame:
    """Return the growth ranking rows on the Pareto frontier of low price and high growth.

    Sorted by ascending price and descending growth, a row is dominated unless its values equal
    those of the first row to reach the running maximum growth. One sort thus replaces a pairwise
    comparison.
    """
    score = F.expr("named_struct('growth', growth_ratio, 'cheapness', -end_median)")
    price_window = Window.partitionBy("flat_type").orderBy(
        "end_median", F.desc("growth_ratio")
    )
    flagged = ranking.withColumn("unbeaten", score == F.max(score).over(price_window))
    return flagged.filter("unbeaten").select(*SERIES_KEYS, "end_median", "growth_ratio")


def price_band_segments(sales: DataFrame) -> DataFrame:
    """Aggregate sales by year, flat type, price band and yearly tertile of price per sqm."""
    sales = with_sale_year(sales)
    fractions = {"low_cut": Fraction(1, 3), "middle_cut": Fraction(2, 3)}
    yearly_tertiles = large_group_quantiles(
        sales, ["sale_year"], "price_per_sqm", fractions
    )
    price_band = round_down_to(
        F.least("resale_price", F.lit(TOP_PRICE_BAND)), PRICE_BAND_WIDTH
    )
    cost_level = F.expr(
        "CASE WHEN price_per_sqm <= low_cut THEN 'low'"
        " WHEN price_per_sqm <= middle_cut THEN 'middle' ELSE 'high' END AS cost_level"
    )
    # Years have four digits, so fewer than 10,000 rows are broadcast.
    return (
        sales.join(F.broadcast(yearly_tertiles), "sale_year")
        .groupBy("sale_year", "flat_type", price_band.alias("price_band"), cost_level)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("count(*) / max(row_count) AS share_of_year"),
            F.expr("avg(floor_area_sqm) AS avg_floor_area_sqm"),
        )
    )


def storey_and_lease_premium(sales: DataFrame) -> DataFrame:
    """Return the median price relative to peers by flat type and storey or remaining lease band."""
    sales = with_sale_year(sales)
    peer_medians = exact_median(sales, PEER_GROUP, "price_per_sqm", "peer_price").drop(
        "sale_count"
    )
    relative_prices = join_lookup(sales, peer_medians, PEER_GROUP, "inner").select(
        "flat_type",
        F.try_divide("price_per_sqm", "peer_price").alias("relative_price"),
        round_down_to(F.col("storey_mid"), STOREYS_PER_BAND)
        .cast("int")
        .alias("storey"),
        round_down_to(F.col("lease_months") / 12, LEASE_YEARS_PER_BAND)
        .cast("int")
        .alias("lease"),
    )
    bands = stack_columns(relative_prices, ["storey", "lease"], "factor", "band_start")
    bands = bands.filter("band_start IS NOT NULL")
    keys = ["factor", "flat_type", "band_start"]
    fractions = {"median_relative_price": MEDIAN}
    medians = large_group_quantiles(bands, keys, "relative_price", fractions)
    return medians.selectExpr(*keys, "row_count AS sale_count", *fractions)


def top_sales(sales: DataFrame, top_n: int = TOP_SALES) -> DataFrame:
    """Return the highest-priced distinct sales per town and year; ties share a rank and are kept.

    A sale with `top_n` distinct higher prices in its own partition cannot qualify. Spark applies
    that limit before the shuffle, so only candidate rows are shuffled.
    """
    price_desc = F.desc("resale_price")
    partition_window = Window.partitionBy("town", "sale_year", "task").orderBy(
        price_desc
    )
    candidates = (
        with_sale_year(sales.select(*SALE_COLUMNS))
        .withColumn("task", F.spark_partition_id())
        .withColumn("rank", F.dense_rank().over(partition_window))
        .filter(F.col("rank") <= top_n)
        .drop("task", "rank")
        .distinct()
    )
    rank = F.rank().over(Window.partitionBy("town", "sale_year").orderBy(price_desc))
    ranked = candidates.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    detail_columns = [column for column in SALE_COLUMNS if column != "town"]
    return ranked.selectExpr(
        "sale_year", "town", "bigint(rank) AS price_rank", *detail_columns
    )
