"""The six report marts over the star warehouse.

Every mart inner-joins the fact to its dimensions, so entities without sales are absent and
a fact row whose key finds no dimension row drops out. An order is one fact row, repeats
included. Money stays decimal through sums and ranks and becomes double only in the output.

The fact is aggregated by the dimension key before the join: the fact is the large side,
the aggregate is at most entity-sized, and map-side partial aggregation absorbs a key that
holds a large share of the sales. Per-group totals (category revenue, buying customers per
country) are a grouped aggregate joined back by value, never a window over a whole group,
and ranks come from ``rank_by``, never from a single-partition window. The per-entity
aggregate that feeds the rows, the group totals and the rank is materialized once, so each
mart reads the fact once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import join_by_value, materialize, rank_by
from tallyhouse.tables import Star, read_star


def average(total: str, priced: str) -> F.Column:
    """Sum over the count of non-NULL values, as a double; NULL when nothing was priced."""
    return F.try_divide(F.col(total).cast("double"), F.col(priced))


def _join_group_total(df: DataFrame, by: str, measure: F.Column, name: str) -> DataFrame:
    return join_by_value(df, by, df.groupBy(by).agg(measure.alias(name)))


# Sale totals that the marts are made of, by name and key.
TOTALS = {
    "product": ["product_id"],
    "customer": ["customer_id"],
    "day": ["date_id"],
    "store": ["store_id"],
    "supplier": ["supplier_id", "product_id"],
}


def sale_totals(fact: DataFrame, name: str) -> DataFrame:
    """The totals of ``TOTALS`` called ``name``: units, decimal revenue, orders and priced orders."""
    return fact.groupBy(*TOTALS[name]).agg(
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count("total_price").alias("priced"),
    )


def add_totals(totals: DataFrame, more: DataFrame, name: str) -> DataFrame:
    """Two sets of the same totals added up."""
    sums = [F.sum(c).cast(t).alias(c) for c, t in (
        ("units", "bigint"), ("revenue", "decimal(38,2)"), ("orders", "bigint"), ("priced", "bigint"))]
    return totals.unionByName(more).groupBy(*TOTALS[name]).agg(*sums)


def product_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per sold product: units and decimal revenue, with the product's own columns."""
    return _described_products(sale_totals(fact, "product"), product)


def _described_products(totals: DataFrame, product: DataFrame) -> DataFrame:
    return totals.select("product_id", "units", "revenue").join(
        product.select("product_id", "name", "category", "price", "rating", "reviews"),
        "product_id", "inner",
    )


def mart_products(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per product: units, revenue, its category's revenue and a rank by units."""
    return _ranked_by_units(materialize(product_sales(fact, product)))


def _ranked_by_units(sold: DataFrame) -> DataFrame:
    with_category = _join_group_total(sold, "category", F.sum("revenue"), "category_revenue")
    ranked = rank_by(with_category, "units", "sales_rank")
    return ranked.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        F.col("units").cast("bigint").alias("total_quantity_sold"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("bigint").alias("total_reviews"),
        F.col("category_revenue").cast("double").alias("category_total_revenue"),
        "sales_rank",
    )


def mart_product_quality(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per sold product: rating, reviews, units and revenue, ranked by rating."""
    return _ranked_by_rating(materialize(product_sales(fact, product)))


def _ranked_by_rating(sold: DataFrame) -> DataFrame:
    return rank_by(sold, "rating", "quality_rank").select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("name").alias("product_name"),
        "category",
        F.col("rating").cast("double").alias("rating"),
        F.col("reviews").cast("bigint").alias("review_count"),
        F.col("units").cast("bigint").alias("total_quantity_sold"),
        F.col("revenue").cast("double").alias("total_revenue"),
        "quality_rank",
    )


def order_totals(fact: DataFrame, key: list[str]) -> DataFrame:
    """Per key: decimal revenue, orders (fact rows) and priced orders (non-NULL prices)."""
    return fact.groupBy(*key).agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count("total_price").alias("priced"),
    )


def mart_customers(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per buying customer: spend, orders, average order, buyers in the country, spend rank."""
    return _customers(order_totals(fact, ["customer_id"]), customer)


def _customers(totals: DataFrame, customer: DataFrame) -> DataFrame:
    per_customer = materialize(totals.join(
        customer.select("customer_id", "first_name", "last_name", "country"), "customer_id", "inner"
    ))
    with_country = _join_group_total(per_customer, "country", F.count(F.lit(1)), "in_country")
    ranked = rank_by(with_country, "revenue", "customer_rank")
    return ranked.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "first_name", "last_name", "country",
        F.col("revenue").cast("double").alias("total_spent"),
        F.col("orders").alias("order_count"),
        average("revenue", "priced").alias("avg_order_value"),
        F.col("in_country").alias("customers_in_country"),
        "customer_rank",
    )


def monthly_totals(fact: DataFrame, date: DataFrame, period: tuple[str, str] = ("year", "month")) -> DataFrame:
    """Per calendar period with sales (year and month by default): revenue, orders, priced orders."""
    return _by_period(order_totals(fact, ["date_id"]), date, period)


def _by_period(per_day: DataFrame, date: DataFrame, period: tuple[str, str] = ("year", "month")) -> DataFrame:
    dated = per_day.join(date.select("date_id", *period), "date_id", "inner")
    return dated.groupBy(*period).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("priced").alias("priced"),
    )


def mart_time(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Per calendar month with sales: revenue, orders and average order, in calendar order."""
    return _months(monthly_totals(fact, date))


def _months(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
        average("revenue", "priced").alias("avg_order_value"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def store_sales(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Per store with sales: decimal revenue and orders, with the store's location."""
    return _located_stores(order_totals(fact, ["store_id"]), store)


def _located_stores(totals: DataFrame, store: DataFrame) -> DataFrame:
    return totals.join(
        store.select("store_id", "store_name", "store_city", "store_country"), "store_id", "inner"
    )


def mart_stores(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Per store with sales: location, revenue, orders, average order and revenue rank."""
    return _ranked_stores(store_sales(fact, store))


def _ranked_stores(sales: DataFrame) -> DataFrame:
    ranked = rank_by(materialize(sales), "revenue", "store_rank")
    return ranked.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        "store_name", "store_city", "store_country",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        average("revenue", "priced").alias("avg_order_value"),
        "store_rank",
    )


def supplier_sales(fact: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Per supplier over sales with a known product: revenue, orders and price sums.

    The average product price counts every sale row once, so the fact is first reduced to
    (supplier, product) pairs with their row counts and the price is weighted by them.
    """
    pairs = fact.groupBy("supplier_id", "product_id").agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    return _priced_suppliers(pairs, supplier, product)


def _priced_suppliers(pairs: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    priced = pairs.join(product.select("product_id", "price"), "product_id", "inner")
    per_supplier = priced.groupBy("supplier_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum(F.col("price") * F.col("orders")).alias("price_total"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("orders"))).alias("price_rows"),
    )
    return per_supplier.join(
        supplier.select("supplier_id", "supplier_name", "supplier_country"), "supplier_id", "inner"
    )


def mart_suppliers(fact: DataFrame, supplier: DataFrame, product: DataFrame) -> DataFrame:
    """Per supplier: revenue, orders, sale-weighted average product price and revenue rank."""
    return _ranked_suppliers(supplier_sales(fact, supplier, product))


def _ranked_suppliers(sales: DataFrame) -> DataFrame:
    ranked = rank_by(materialize(sales), "revenue", "supplier_rank")
    return ranked.select(
        F.col("supplier_id").cast("bigint").alias("supplier_id"),
        "supplier_name", "supplier_country",
        F.col("revenue").cast("double").alias("total_revenue"),
        average("price_total", "price_rows").alias("avg_product_price"),
        F.col("orders").cast("bigint").alias("total_orders"),
        "supplier_rank",
    )


def build_marts(star: Star) -> dict[str, DataFrame]:
    """The six marts keyed by their report table names; the two of products share one aggregate."""
    sold = materialize(product_sales(star.fact, star.product))
    return {
        "report_products_sales": _ranked_by_units(sold),
        "report_customers_sales": mart_customers(star.fact, star.customer),
        "report_time_sales": mart_time(star.fact, star.date),
        "report_stores_sales": mart_stores(star.fact, star.store),
        "report_suppliers_sales": mart_suppliers(star.fact, star.supplier, star.product),
        "report_product_quality": _ranked_by_rating(sold),
    }


def marts_from_totals(totals: dict[str, DataFrame], star: Star) -> dict[str, DataFrame]:
    """The same six marts from stored ``TOTALS``, without the sales themselves."""
    sold = materialize(_described_products(totals["product"], star.product))
    return {
        "report_products_sales": _ranked_by_units(sold),
        "report_customers_sales": _customers(totals["customer"], star.customer),
        "report_time_sales": _months(_by_period(totals["day"], star.date)),
        "report_stores_sales": _ranked_stores(_located_stores(totals["store"], star.store)),
        "report_suppliers_sales": _ranked_suppliers(
            _priced_suppliers(totals["supplier"], star.supplier, star.product)),
        "report_product_quality": _ranked_by_rating(sold),
    }


# Jobs over a warehouse folder holding the star tables.

def mart_products_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return mart_products(s.fact, s.product)


def mart_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return mart_customers(s.fact, s.customer)


def mart_time_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return mart_time(s.fact, s.date)


def mart_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return mart_stores(s.fact, s.store)


def mart_suppliers_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return mart_suppliers(s.fact, s.supplier, s.product)


def mart_product_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return mart_product_quality(s.fact, s.product)


# DuckDB statements of the same marts over the stored star tables.

MART_PRODUCTS_SQL = """
WITH m AS (
  SELECT f.product_id, any_value(p.name) AS name, any_value(p.category) AS category,
         sum(f.quantity) AS units, sum(f.total_price) AS revenue,
         any_value(p.rating) AS rating, any_value(p.reviews) AS reviews
  FROM star_fact_sale f JOIN star_product p ON f.product_id = p.product_id
  GROUP BY f.product_id)
SELECT product_id::BIGINT AS product_id, name AS product_name, category, units::BIGINT AS total_quantity_sold,
       revenue::DOUBLE AS total_revenue, rating::DOUBLE AS avg_rating,
       reviews::BIGINT AS total_reviews,
       (sum(revenue) OVER (PARTITION BY category))::DOUBLE AS category_total_revenue,
       (rank() OVER (ORDER BY units DESC NULLS LAST))::INTEGER AS sales_rank
FROM m
"""

MART_PRODUCT_QUALITY_SQL = """
WITH m AS (
  SELECT f.product_id, any_value(p.name) AS name, any_value(p.category) AS category,
         sum(f.quantity) AS units, sum(f.total_price) AS revenue,
         any_value(p.rating) AS rating, any_value(p.reviews) AS reviews
  FROM star_fact_sale f JOIN star_product p ON f.product_id = p.product_id
  GROUP BY f.product_id)
SELECT product_id::BIGINT AS product_id, name AS product_name, category, rating::DOUBLE AS rating,
       reviews::BIGINT AS review_count, units::BIGINT AS total_quantity_sold,
       revenue::DOUBLE AS total_revenue,
       (rank() OVER (ORDER BY rating DESC NULLS LAST))::INTEGER AS quality_rank
FROM m
"""

MART_CUSTOMERS_SQL = """
WITH m AS (
  SELECT f.customer_id, any_value(c.first_name) AS first_name,
         any_value(c.last_name) AS last_name, any_value(c.country) AS country,
         sum(f.total_price) AS spent, count(*) AS orders, count(f.total_price) AS priced
  FROM star_fact_sale f JOIN star_customer c ON f.customer_id = c.customer_id
  GROUP BY f.customer_id)
SELECT customer_id::BIGINT AS customer_id, first_name, last_name, country, spent::DOUBLE AS total_spent,
       orders::BIGINT AS order_count,
       CASE WHEN priced > 0 THEN spent::DOUBLE / priced END AS avg_order_value,
       (count(*) OVER (PARTITION BY country))::BIGINT AS customers_in_country,
       (rank() OVER (ORDER BY spent DESC NULLS LAST))::INTEGER AS customer_rank
FROM m
"""

MART_TIME_SQL = """
SELECT d.year::INTEGER AS year, d.month::INTEGER AS month,
       sum(f.total_price)::DOUBLE AS total_revenue, count(*)::BIGINT AS total_orders,
       CASE WHEN count(f.total_price) > 0
            THEN sum(f.total_price)::DOUBLE / count(f.total_price) END AS avg_order_value
FROM star_fact_sale f JOIN star_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month
"""

MART_STORES_SQL = """
WITH m AS (
  SELECT f.store_id, any_value(s.store_name) AS store_name, any_value(s.store_city) AS store_city,
         any_value(s.store_country) AS store_country, sum(f.total_price) AS revenue,
         count(*) AS orders, count(f.total_price) AS priced
  FROM star_fact_sale f JOIN star_store s ON f.store_id = s.store_id
  GROUP BY f.store_id)
SELECT store_id::BIGINT AS store_id, store_name, store_city, store_country, revenue::DOUBLE AS total_revenue,
       orders::BIGINT AS total_orders,
       CASE WHEN priced > 0 THEN revenue::DOUBLE / priced END AS avg_order_value,
       (rank() OVER (ORDER BY revenue DESC NULLS LAST))::INTEGER AS store_rank
FROM m
"""

MART_SUPPLIERS_SQL = """
WITH m AS (
  SELECT f.supplier_id, any_value(s.supplier_name) AS supplier_name,
         any_value(s.supplier_country) AS supplier_country, sum(f.total_price) AS revenue,
         avg(p.price) AS avg_price, count(*) AS orders
  FROM star_fact_sale f
  JOIN star_supplier s ON f.supplier_id = s.supplier_id
  JOIN star_product p ON f.product_id = p.product_id
  GROUP BY f.supplier_id)
SELECT supplier_id::BIGINT AS supplier_id, supplier_name, supplier_country, revenue::DOUBLE AS total_revenue,
       avg_price::DOUBLE AS avg_product_price, orders::BIGINT AS total_orders,
       (rank() OVER (ORDER BY revenue DESC NULLS LAST))::INTEGER AS supplier_rank
FROM m
"""
