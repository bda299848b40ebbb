"""Product documents and the shop's search.

A search parameter that is not given adds no condition; a given one (even the
empty string) tests case-insensitive containment.  "Has a matching category"
and "has a matching product" are written as semi-joins through the link
table, so each product or category is kept at most once no matter how many
links match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_analytics.functions.text import fold
from retail_analytics.store import Store

CATEGORY_NAMES = T.ArrayType(T.StringType())


def contains_folded(col: Column, text: str) -> Column:
    return fold(col).contains(fold(F.lit(text)))


def category_names_per_product(store: Store, products: DataFrame | None = None) -> DataFrame:
    """``product_id, categories``: distinct linked names, sorted by code point.

    ``products`` (``product_id``) limits the work to the products that are asked for.

    The set per product is bounded by the number of distinct category names,
    and ``collect_set`` is merged partially on each task before the shuffle.
    """
    categories = store.categories.select(F.col("id").alias("category_id"), "name")
    links = store.product_categories.select("product_id", "category_id")
    if products is not None:
        links = links.join(products, "product_id", "left_semi")
    return (
        links.join(categories, "category_id")
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_set("name")).alias("categories"))
    )


def product_documents(store: Store, products: DataFrame | None = None) -> DataFrame:
    """Every product (or every row of ``products``) with its category names."""
    base = (products if products is not None else store.products).select("id", "name", "price")
    wanted = None if products is None else products.select(F.col("id").alias("product_id"))
    names = category_names_per_product(store, wanted).withColumnRenamed("product_id", "id")
    return base.join(names, "id", "left").select(
        "id", "name", "price",
        F.coalesce(F.col("categories"), F.array().cast(CATEGORY_NAMES)).alias("categories"),
    )


PRODUCT_DOCUMENTS_SQL = """
WITH names AS (
  SELECT pc.product_id, list_sort(list_distinct(list(c.name))) AS categories
  FROM product_categories pc JOIN categories c ON c.id = pc.category_id
  GROUP BY pc.product_id
)
SELECT p.id, p.name, p.price, coalesce(n.categories, []::VARCHAR[]) AS categories
FROM products p LEFT JOIN names n ON n.product_id = p.id
"""


def _linked(store: Store) -> DataFrame:
    """``product_id, category_id, category_name`` for links to existing categories."""
    categories = store.categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )
    return store.product_categories.select("product_id", "category_id").join(categories, "category_id")


def matching_products(store: Store, name: str | None = None, category: str | None = None) -> DataFrame:
    """Rows of ``products`` kept by the search parameters."""
    products = store.products
    if name is not None:
        products = products.filter(contains_folded(F.col("name"), name))
    if category is not None:
        hits = _linked(store).filter(contains_folded(F.col("category_name"), category))
        products = products.join(hits.select(F.col("product_id").alias("id")), "id", "left_semi")
    return products


def matching_categories(store: Store, name: str | None = None, category: str | None = None) -> DataFrame:
    """Rows of ``categories`` kept by the search parameters."""
    categories = store.categories
    if category is not None:
        categories = categories.filter(contains_folded(F.col("name"), category))
    if name is not None:
        products = store.products.filter(contains_folded(F.col("name"), name)).select(
            F.col("id").alias("product_id")
        )
        hits = store.product_categories.select("product_id", F.col("category_id").alias("id")).join(
            products, "product_id", "left_semi"
        )
        categories = categories.join(hits.select("id"), "id", "left_semi")
    return categories


def search_products(store: Store, name: str | None = None, category: str | None = None) -> DataFrame:
    """Matching products as product documents (all their categories listed)."""
    given = name is not None or category is not None
    return product_documents(store, matching_products(store, name, category) if given else None)


def search_categories(store: Store, name: str | None = None, category: str | None = None) -> DataFrame:
    """Matching categories: ``id, name``."""
    return matching_categories(store, name, category).select("id", "name")


def search(store: Store, name: str | None = None, category: str | None = None) -> DataFrame:
    """Both lists of one search as rows of ``kind, id, name, categories``."""
    products = search_products(store, name, category).select(
        F.lit("product").alias("kind"), "id", "name", "categories"
    )
    categories = search_categories(store, name, category).select(
        F.lit("category").alias("kind"), "id", "name",
        F.lit(None).cast(CATEGORY_NAMES).alias("categories"),
    )
    return products.unionByName(categories)


def _contains_sql(col: str, text: str) -> str:
    escaped = text.replace("'", "''")
    return f"contains(lower({col}), lower('{escaped}'))"


def search_products_sql(name: str | None = None, category: str | None = None) -> str:
    conds = ["TRUE"]
    if name is not None:
        conds.append(_contains_sql("p.name", name))
    if category is not None:
        conds.append(
            "EXISTS (SELECT 1 FROM product_categories pc JOIN categories c ON c.id = pc.category_id "
            f"WHERE pc.product_id = p.id AND {_contains_sql('c.name', category)})"
        )
    return f"""
WITH docs AS ({PRODUCT_DOCUMENTS_SQL})
SELECT d.* FROM docs d JOIN products p ON p.id = d.id WHERE {' AND '.join(conds)}
"""


def search_categories_sql(name: str | None = None, category: str | None = None) -> str:
    conds = ["TRUE"]
    if category is not None:
        conds.append(_contains_sql("c.name", category))
    if name is not None:
        conds.append(
            "EXISTS (SELECT 1 FROM product_categories pc JOIN products p ON p.id = pc.product_id "
            f"WHERE pc.category_id = c.id AND {_contains_sql('p.name', name)})"
        )
    return f"SELECT c.id, c.name FROM categories c WHERE {' AND '.join(conds)}"


def search_sql(name: str | None = None, category: str | None = None) -> str:
    return f"""
SELECT 'product' AS kind, id, name, categories FROM ({search_products_sql(name, category)})
UNION ALL
SELECT 'category' AS kind, id, name, NULL::VARCHAR[] AS categories FROM ({search_categories_sql(name, category)})
"""
