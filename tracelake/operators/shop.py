"""Shop tables: best-selling products per buyer location and newest-first pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.ordering import page, with_totals


def top_product_per_location(purchases: DataFrame, buyers: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer location, every product tied for the most purchases there.

    Sales are counted per (location, product id) with map-side partial
    aggregation, so a best-selling product does not overload one task; the
    per-location maximum includes product ids missing from ``products``.
    """
    sales = (purchases.select("client_id", "produit_id")
             .join(buyers.select("client_id", "localisation").filter(F.col("localisation").isNotNull()),
                   on="client_id", how="inner")
             .groupBy("localisation", "produit_id").agg(F.count(F.lit(1)).alias("sales")))
    best = sales.withColumn("_best", F.max("sales").over(Window.partitionBy("localisation")))
    top = best.filter(F.col("sales") == F.col("_best"))
    return (top.join(products.select("produit_id", "nom", "prix", "image_path"), on="produit_id", how="inner")
            .select("localisation", "produit_id", "nom", "prix", "image_path", "sales"))


def newest_page(df: DataFrame, date_col: str, id_col: str, page_number: int = 1, limit: int = 10) -> DataFrame:
    """Rows newest first (ties by id), one page, with the total row count on every row."""
    rows = page(df, [F.col(date_col).desc(), F.col(id_col).asc()], page_number, limit)
    return with_totals(rows, df, None)


def newest_products_page(products: DataFrame, page_number: int = 1, limit: int = 10) -> DataFrame:
    return newest_page(products, "date_ajout", "produit_id", page_number, limit).select(
        "position", "produit_id", "nom", "prix", "image_path", "date_ajout", "total")


def newest_buyers_page(buyers: DataFrame, page_number: int = 2, limit: int = 10) -> DataFrame:
    return newest_page(buyers, "date_inscription", "client_id", page_number, limit).select(
        "position", "client_id", "localisation", "date_inscription", "total")


TOP_PRODUCT_PER_LOCATION_SQL = """
WITH s AS (
  SELECT b.localisation, p.produit_id, count(*) AS sales
  FROM purchases p JOIN buyers b ON p.client_id = b.client_id
  WHERE b.localisation IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, max(sales) OVER (PARTITION BY localisation) AS best FROM s)
SELECT m.localisation, m.produit_id, pr.nom, pr.prix, pr.image_path, m.sales::BIGINT AS sales
FROM m JOIN products pr ON pr.produit_id = m.produit_id WHERE m.sales = m.best
"""

NEWEST_PRODUCTS_PAGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY date_ajout DESC, produit_id) AS position FROM products)
SELECT position::INTEGER AS position, produit_id, nom, prix, image_path, date_ajout,
       (SELECT count(*) FROM products)::BIGINT AS total
FROM r WHERE position <= 10
"""

NEWEST_BUYERS_PAGE_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY date_inscription DESC, client_id) AS position FROM buyers)
SELECT position::INTEGER AS position, client_id, localisation, date_inscription,
       (SELECT count(*) FROM buyers)::BIGINT AS total
FROM r WHERE position BETWEEN 11 AND 20
"""
