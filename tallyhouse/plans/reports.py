"""Report questions answered from the marts.

Top-k reports are the only place a limit appears: ordering by the measure and then the key
and keeping k rows plans as a per-task top-k followed by one merge of k rows per task.
Rollups recompute averages from sums at every level, never averaging averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import add_positions
from tallyhouse.plans import marts
from tallyhouse.tables import read_star, read_table


def _level_of(grouping_id: F.Column) -> F.Column:
    # grouping_id of rollup(a, b): 0 for (a, b), 1 for (a), 3 for the grand total.
    return F.when(grouping_id == 0, 0).when(grouping_id == 1, 1).otherwise(2).cast("int")


def top_products(products_mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most units; ties at the cut go to the smaller id."""
    return products_mart.orderBy(
        F.col("total_quantity_sold").desc_nulls_last(), F.col("product_id").asc()
    ).limit(n).select(
        "product_id", "product_name", "total_quantity_sold", "total_revenue", "sales_rank"
    )


def category_revenue(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue and number of sold products per category as written."""
    return marts.product_sales(fact, product).groupBy("category").agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("product_count"),
    )


def product_ratings(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Rating and review count of every product that sold."""
    sold = fact.select("product_id").distinct()
    return product.join(sold, "product_id", "left_semi").select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("rating").cast("double").alias("rating"),
        F.col("reviews").cast("bigint").alias("reviews"),
    )


def top_customers(customers_mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers who spent most."""
    return customers_mart.orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()
    ).limit(n).select(
        "customer_id", "first_name", "last_name", "total_spent", "order_count", "customer_rank"
    )


def customers_by_country(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Number of distinct buying customers per customer country as written."""
    buyers = fact.select("customer_id").distinct()
    return (
        customer.join(buyers, "customer_id", "left_semi")
        .groupBy("country")
        .agg(F.countDistinct("customer_id").alias("customer_count"))
    )


def customer_avg_order(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Average order value and order count of every buying customer."""
    per_customer = marts.order_totals(fact, ["customer_id"]).join(
        customer.select("customer_id"), "customer_id", "inner"
    )
    return per_customer.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        marts.average("revenue", "priced").alias("avg_order_value"),
        F.col("orders").alias("order_count"),
    )


def sales_trends(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Monthly rows (level 0), yearly rows (level 1) and a grand total (level 2)."""
    monthly = marts.monthly_totals(fact, date)
    rolled = monthly.rollup("year", "month").agg(
        F.grouping_id().alias("__gid"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("priced").alias("priced"),
    )
    return rolled.select(
        _level_of(F.col("__gid")).alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
        marts.average("revenue", "priced").alias("avg_order_value"),
    )


def quarterly_trends(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Quarterly rows (level 0), yearly rows (level 1) and a grand total (level 2)."""
    quarterly = marts.monthly_totals(fact, date, ("year", "quarter"))
    rolled = quarterly.rollup("year", "quarter").agg(
        F.grouping_id().alias("__gid"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("priced").alias("priced"),
    )
    return rolled.select(
        _level_of(F.col("__gid")).alias("level"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
        marts.average("revenue", "priced").alias("avg_order_value"),
    )


def period_comparison(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Each month's revenue against the calendar month before and the same month a year before.

    Months are matched by their index ``year * 12 + month``, so a missing month is never
    replaced by an earlier one.
    """
    monthly = marts.monthly_totals(fact, date).select(
        "year", "month", (F.col("year") * 12 + F.col("month")).alias("idx"),
        F.col("revenue").cast("double").alias("total_revenue"),
    )
    prev_month = monthly.select((F.col("idx") + 1).alias("idx"), F.col("total_revenue").alias("pm"))
    prev_year = monthly.select((F.col("idx") + 12).alias("idx"), F.col("total_revenue").alias("py"))
    joined = monthly.join(prev_month, "idx", "left").join(prev_year, "idx", "left")

    def change(divisor: str) -> F.Column:
        d = F.col(divisor)
        return F.when(d.isNotNull() & (d != 0), F.col("total_revenue") / d - 1)

    return joined.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "total_revenue",
        F.col("pm").alias("prev_month_revenue"),
        change("pm").alias("mom_change"),
        F.col("py").alias("prev_year_revenue"),
        change("py").alias("yoy_change"),
    )


def monthly_avg_order(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Average order value per calendar month with sales."""
    return marts.monthly_totals(fact, date).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        marts.average("revenue", "priced").alias("avg_order_value"),
    )


def top_stores(stores_mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` stores with most revenue."""
    return stores_mart.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc()
    ).limit(n).select(
        "store_id", "store_name", "store_city", "total_revenue", "total_orders", "store_rank"
    )


def sales_by_store_geo(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Revenue, orders and stores by (country, city), per country, and in total."""
    per_store = marts.store_sales(fact, store)
    rolled = per_store.rollup("store_country", "store_city").agg(
        F.grouping_id().alias("__gid"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("stores"),
    )
    return rolled.select(
        _level_of(F.col("__gid")).alias("level"),
        "store_country", "store_city",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
        F.col("stores").cast("bigint").alias("store_count"),
    )


def store_avg_order(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Average order value per store with sales."""
    return marts.store_sales(fact, store).select(
        F.col("store_id").cast("bigint").alias("store_id"),
        "store_name",
        marts.average("revenue", "priced").alias("avg_order_value"),
    )


def top_suppliers(suppliers_mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` suppliers with most revenue."""
    return suppliers_mart.orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc()
    ).limit(n).select(
        "supplier_id", "supplier_name", "supplier_country", "total_revenue", "total_orders",
        "supplier_rank",
    )


def supplier_avg_price(fact: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Average price of the products each supplier sold, each sale row counted once."""
    return marts.supplier_sales(fact, supplier, product).select(
        F.col("supplier_id").cast("bigint").alias("supplier_id"),
        "supplier_name",
        marts.average("price_total", "price_rows").alias("avg_product_price"),
    )


def sales_by_supplier_country(fact: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue, orders and suppliers per supplier country."""
    return marts.supplier_sales(fact, supplier, product).groupBy("supplier_country").agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count(F.lit(1)).alias("supplier_count"),
    )


def rating_extremes(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Every sold product at the highest or the lowest rating, ties kept, NULLs skipped."""
    sold = product_ratings(fact, product)
    bounds = sold.agg(F.max("rating").alias("hi"), F.min("rating").alias("lo"))
    # Exactly two rows: (extreme, rating); a broadcast of a fixed size.
    extremes = bounds.select(F.explode(F.array(
        F.struct(F.lit("highest").alias("extreme"), F.col("hi").alias("value")),
        F.struct(F.lit("lowest").alias("extreme"), F.col("lo").alias("value")),
    )).alias("e")).select("e.extreme", "e.value").where(F.col("value").isNotNull())
    return sold.join(F.broadcast(extremes), sold["rating"] == extremes["value"], "inner").select(
        "product_id", "product_name", "rating", "extreme"
    )


def rating_sales_corr(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Pearson correlation of rating with units sold over sold products with both values.

    NULL when fewer than two pairs or when either side is constant.
    """
    pairs = marts.product_sales(fact, product).select(
        F.col("rating").cast("double").alias("x"), F.col("units").cast("double").alias("y")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    return stats.select(
        F.col("pairs").cast("bigint").alias("pairs"),
        F.when(
            F.col("pairs") >= 2, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
        ).alias("correlation"),
    )


def most_reviewed(fact: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sold products with most reviews."""
    return product_ratings(fact, product).orderBy(
        F.col("reviews").desc_nulls_last(), F.col("product_id").asc()
    ).limit(n).select("product_id", "product_name", F.col("reviews").alias("review_count"), "rating")


def time_series_readback(fact: DataFrame, date: DataFrame) -> DataFrame:
    """The monthly mart in calendar order with its 1-based position."""
    monthly = marts.mart_time(fact, date)
    positioned = add_positions(
        monthly, [F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()], "position", 1
    )
    return positioned.select(
        F.col("position").cast("int").alias("position"),
        "year", "month", "total_revenue", "total_orders", "avg_order_value",
    )


def mart_page(
    mart: DataFrame,
    start: int = 0,
    n: int = 10,
    rank: str = "customer_rank",
    key: str = "customer_id",
    columns: tuple[str, ...] = ("customer_id", "total_spent", "customer_rank"),
) -> DataFrame:
    """Rows start+1 .. start+n of a ranked mart in (rank, key) order, with their position.

    Only rows ranked up to the end of the page are sorted, by the distributed numbering.
    """
    # A row's position is never below its rank, so rows ranked past the page can't be on it.
    positioned = add_positions(
        mart.where(F.col(rank) <= start + n).select(*dict.fromkeys([*columns, rank, key])),
        [F.col(rank).asc_nulls_last(), F.col(key).asc()],
        "position", 1,
    )
    return positioned.where(
        (F.col("position") > start) & (F.col("position") <= start + n)
    ).select(F.col("position").cast("int").alias("position"), *columns)


def mart_lookup(products_mart: DataFrame, product_id: int = 42) -> DataFrame:
    """One product-mart row by key; ranks were computed over the whole mart."""
    return products_mart.where(F.col("product_id") == product_id)


def approx_customers_by_country(staging: DataFrame, exact_below: int = 200) -> DataFrame:
    """Estimated distinct customer ids per customer country, exact for small countries.

    A HyperLogLog++ sketch (1% relative error) is merged map-side per country. Countries whose
    estimate is under ``exact_below`` are then counted exactly over their own rows only, which
    are few distinct (country, id) pairs after map-side de-duplication.
    """
    keyed = staging.select("customer_country", "sale_customer_id")
    estimate = keyed.groupBy("customer_country").agg(
        F.approx_count_distinct("sale_customer_id", 0.01).alias("estimate")
    )
    small = estimate.where(F.col("estimate") < exact_below).select(
        F.col("customer_country").alias("__country")
    )
    exact = (
        keyed.join(small, keyed["customer_country"].eqNullSafe(small["__country"]), "left_semi")
        .groupBy("customer_country")
        .agg(F.countDistinct("sale_customer_id").alias("exact"))
        .withColumnRenamed("customer_country", "__country")
    )
    joined = estimate.join(exact, estimate["customer_country"].eqNullSafe(exact["__country"]), "left")
    return joined.select(
        "customer_country", F.coalesce("exact", "estimate").cast("bigint").alias("customers")
    )


# Jobs over a warehouse folder holding the star tables.

def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products(marts.mart_products_job(spark, folder))


def category_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return category_revenue(s.fact, s.product)


def product_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return product_ratings(s.fact, s.product)


def top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(marts.mart_customers_job(spark, folder))


def customers_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return customers_by_country(s.fact, s.customer)


def customer_avg_order_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return customer_avg_order(s.fact, s.customer)


def sales_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return sales_trends(s.fact, s.date)


def quarterly_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return quarterly_trends(s.fact, s.date)


def period_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return period_comparison(s.fact, s.date)


def monthly_avg_order_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return monthly_avg_order(s.fact, s.date)


def top_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_stores(marts.mart_stores_job(spark, folder))


def sales_by_store_geo_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return sales_by_store_geo(s.fact, s.store)


def store_avg_order_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return store_avg_order(s.fact, s.store)


def top_suppliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_suppliers(marts.mart_suppliers_job(spark, folder))


def supplier_avg_price_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return supplier_avg_price(s.fact, s.supplier, s.product)


def sales_by_supplier_country_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return sales_by_supplier_country(s.fact, s.supplier, s.product)


def rating_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rating_extremes(s.fact, s.product)


def rating_sales_corr_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rating_sales_corr(s.fact, s.product)


def most_reviewed_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return most_reviewed(s.fact, s.product)


def time_series_readback_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return time_series_readback(s.fact, s.date)


def mart_page_job(spark: SparkSession, folder: str) -> DataFrame:
    return mart_page(marts.mart_customers_job(spark, folder))


def mart_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return mart_lookup(marts.mart_products_job(spark, folder))


def approx_customers_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customers_by_country(read_table(spark, folder, "pet_sale_staging"))


# DuckDB statements of the same results over the stored star tables.

_PRODUCTS = "(" + marts.MART_PRODUCTS_SQL + ")"
_CUSTOMERS = "(" + marts.MART_CUSTOMERS_SQL + ")"
_STORES = "(" + marts.MART_STORES_SQL + ")"
_SUPPLIERS = "(" + marts.MART_SUPPLIERS_SQL + ")"
_TIME = "(" + marts.MART_TIME_SQL + ")"
_SOLD_PRODUCTS = """(SELECT p.product_id::BIGINT AS product_id, p.name AS product_name,
  p.rating::DOUBLE AS rating, p.reviews::BIGINT AS reviews FROM star_product p
  WHERE p.product_id IN (SELECT product_id FROM star_fact_sale))"""

TOP_PRODUCTS_SQL = f"""SELECT product_id, product_name, total_quantity_sold, total_revenue, sales_rank
FROM {_PRODUCTS} ORDER BY total_quantity_sold DESC NULLS LAST, product_id LIMIT 10"""

CATEGORY_REVENUE_SQL = """SELECT p.category, sum(f.total_price)::DOUBLE AS total_revenue,
  count(DISTINCT f.product_id)::BIGINT AS product_count
FROM star_fact_sale f JOIN star_product p ON f.product_id = p.product_id GROUP BY p.category"""

PRODUCT_RATINGS_SQL = f"SELECT * FROM {_SOLD_PRODUCTS}"

TOP_CUSTOMERS_SQL = f"""SELECT customer_id, first_name, last_name, total_spent, order_count,
  customer_rank FROM {_CUSTOMERS} ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10"""

CUSTOMERS_BY_COUNTRY_SQL = """SELECT country, count(DISTINCT customer_id)::BIGINT AS customer_count
FROM star_customer WHERE customer_id IN (SELECT customer_id FROM star_fact_sale) GROUP BY country"""

CUSTOMER_AVG_ORDER_SQL = f"SELECT customer_id, avg_order_value, order_count FROM {_CUSTOMERS}"

SALES_TRENDS_SQL = """
SELECT CASE grouping(d.year, d.month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level,
       d.year::INTEGER AS year, d.month::INTEGER AS month,
       sum(f.total_price)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders,
       sum(f.total_price)::DOUBLE / nullif(count(f.total_price), 0) AS avg_order_value
FROM star_fact_sale f JOIN star_date d ON f.date_id = d.date_id
GROUP BY ROLLUP (d.year, d.month)"""

QUARTERLY_TRENDS_SQL = """
SELECT CASE grouping(d.year, d.quarter) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER AS level,
       d.year::INTEGER AS year, d.quarter::INTEGER AS quarter,
       sum(f.total_price)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders,
       sum(f.total_price)::DOUBLE / nullif(count(f.total_price), 0) AS avg_order_value
FROM star_fact_sale f JOIN star_date d ON f.date_id = d.date_id
GROUP BY ROLLUP (d.year, d.quarter)"""

PERIOD_COMPARISON_SQL = f"""
WITH m AS (SELECT year, month, year * 12 + month AS idx, total_revenue FROM {_TIME})
SELECT m.year, m.month, m.total_revenue, pm.total_revenue AS prev_month_revenue,
       CASE WHEN pm.total_revenue <> 0 THEN m.total_revenue / pm.total_revenue - 1 END AS mom_change,
       py.total_revenue AS prev_year_revenue,
       CASE WHEN py.total_revenue <> 0 THEN m.total_revenue / py.total_revenue - 1 END AS yoy_change
FROM m LEFT JOIN m pm ON pm.idx = m.idx - 1 LEFT JOIN m py ON py.idx = m.idx - 12"""

MONTHLY_AVG_ORDER_SQL = f"SELECT year, month, avg_order_value FROM {_TIME}"

TOP_STORES_SQL = f"""SELECT store_id, store_name, store_city, total_revenue, total_orders, store_rank
FROM {_STORES} ORDER BY total_revenue DESC NULLS LAST, store_id LIMIT 5"""

SALES_BY_STORE_GEO_SQL = """
SELECT CASE grouping(s.store_country, s.store_city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INTEGER
         AS level,
       s.store_country, s.store_city, sum(f.total_price)::DOUBLE AS total_revenue,
       count(*)::BIGINT AS total_orders, count(DISTINCT f.store_id)::BIGINT AS store_count
FROM star_fact_sale f JOIN star_store s ON f.store_id = s.store_id
GROUP BY ROLLUP (s.store_country, s.store_city)"""

STORE_AVG_ORDER_SQL = f"SELECT store_id, store_name, avg_order_value FROM {_STORES}"

TOP_SUPPLIERS_SQL = f"""SELECT supplier_id, supplier_name, supplier_country, total_revenue,
  total_orders, supplier_rank FROM {_SUPPLIERS}
ORDER BY total_revenue DESC NULLS LAST, supplier_id LIMIT 5"""

SUPPLIER_AVG_PRICE_SQL = f"SELECT supplier_id, supplier_name, avg_product_price FROM {_SUPPLIERS}"

SALES_BY_SUPPLIER_COUNTRY_SQL = """
SELECT s.supplier_country, sum(f.total_price)::DOUBLE AS total_revenue,
       count(*)::BIGINT AS total_orders, count(DISTINCT f.supplier_id)::BIGINT AS supplier_count
FROM star_fact_sale f JOIN star_supplier s ON f.supplier_id = s.supplier_id
JOIN star_product p ON f.product_id = p.product_id GROUP BY s.supplier_country"""

RATING_EXTREMES_SQL = f"""
WITH p AS {_SOLD_PRODUCTS}
SELECT product_id, product_name, rating, 'highest' AS extreme FROM p
WHERE rating = (SELECT max(rating) FROM p)
UNION ALL
SELECT product_id, product_name, rating, 'lowest' AS extreme FROM p
WHERE rating = (SELECT min(rating) FROM p)"""

RATING_SALES_CORR_SQL = """
WITH m AS (SELECT p.rating::DOUBLE AS x, sum(f.quantity)::DOUBLE AS y
  FROM star_fact_sale f JOIN star_product p ON f.product_id = p.product_id GROUP BY p.product_id, p.rating)
SELECT count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END
         AS correlation
FROM m WHERE x IS NOT NULL AND y IS NOT NULL"""

MOST_REVIEWED_SQL = f"""SELECT product_id, product_name, reviews AS review_count, rating
FROM {_SOLD_PRODUCTS} ORDER BY reviews DESC NULLS LAST, product_id LIMIT 10"""

TIME_SERIES_READBACK_SQL = f"""SELECT (row_number() OVER (ORDER BY year NULLS LAST, month NULLS LAST))::INTEGER AS position,
  year, month, total_revenue, total_orders, avg_order_value FROM {_TIME}"""

MART_PAGE_SQL = f"""SELECT * FROM (SELECT (row_number() OVER (ORDER BY customer_rank, customer_id))::INTEGER
  AS position, customer_id, total_spent, customer_rank FROM {_CUSTOMERS}) WHERE position <= 10"""

MART_LOOKUP_SQL = f"SELECT * FROM {_PRODUCTS} WHERE product_id = 42"
