"""Catalog load: validate uploaded lines, judge uploads, add products,
categories and links.

An upload is a list of ``categories,name,price`` lines (no header, no
quoting; categories separated by ``|``).  An upload loads whole or not at all:
its first failing line, by line number, decides.  All uploads of a batch are
checked against the same stored catalog; ``catalog_upload_serial`` instead
applies them one after another.

Scale notes: every per-line rule is a column expression; the existing-name
check is one join against names folded and reduced to their lowest id; the
per-upload verdict is an aggregation (``min_by`` over failing lines), so no
upload is ever collected into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.numbers import DECIMAL_PATTERN, parse_price
from retail_analytics.functions.text import WHITE_SPACE_CLASS, fold, message, strip_space
from retail_analytics.operators.ids import max_id, with_new_ids
from retail_analytics.sources.snapshots import materialize

FIELD_COUNT_ERROR = "Incorrect number of values on line {}."
PRICE_ERROR = "Incorrect price on line {}."
EXISTING_NAME_ERROR = "Product {} already exists."


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``category_list, name, price`` and check it.

    Rule 1: exactly three comma-separated fields.  Rule 2: the price, stripped
    of white space, is plain or exponent decimal notation, not below zero, and
    fits ``decimal(18,2)`` after rounding half up.  Stored products are not
    consulted here.
    """
    parts = F.split(F.col("line"), ",", -1)
    three = F.size(parts) == 3
    price = F.when(three, parse_price(F.get(parts, 2)))
    error = (
        F.when(~three, message(FIELD_COUNT_ERROR, F.col("line_no")))
        .when(price.isNull(), message(PRICE_ERROR, F.col("line_no")))
    )
    return lines.select(
        "upload_id", "line_no",
        F.when(three, F.get(parts, 0)).alias("category_list"),
        F.when(three, F.get(parts, 1)).alias("name"),
        F.when(error.isNull(), price).alias("price"),
        error.alias("error"),
    )


def stored_names(products: DataFrame) -> DataFrame:
    """``folded_name, existing_id``: lowest product id per case-folded name."""
    return products.groupBy(fold(F.col("name")).alias("folded_name")).agg(
        F.min("id").alias("existing_id")
    )


def flag_existing_products(validated: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with three fields whose name is already stored, ignoring case."""
    return (
        validated.filter(F.col("name").isNotNull())
        .withColumn("folded_name", fold(F.col("name")))
        .join(stored_names(products), "folded_name", "left")
        .select(
            "upload_id", "line_no", "name", "existing_id",
            F.when(F.col("existing_id").isNotNull(), message(EXISTING_NAME_ERROR, F.col("name")))
            .alias("error"),
        )
    )


def judge_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its first failing rule (1, 2, then 3 against ``products``)."""
    validated = validate_catalog_lines(lines)
    existing = stored_names(products)
    return (
        validated.withColumn("folded_name", fold(F.col("name")))
        .join(existing, "folded_name", "left")
        .withColumn(
            "error",
            F.coalesce(
                F.col("error"),
                F.when(F.col("existing_id").isNotNull(), message(EXISTING_NAME_ERROR, F.col("name"))),
            ),
        )
    )


def _first_failure(error: Column, line_no: Column) -> tuple[Column, Column]:
    failing = F.when(error.isNotNull(), line_no)
    return F.min(failing), F.min_by(error, failing)


def catalog_upload_verdicts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per upload: ``n_lines, first_bad_line, error, accepted``."""
    judged = judge_lines(lines, products)
    first_bad, first_error = _first_failure(F.col("error"), F.col("line_no"))
    return (
        judged.groupBy("upload_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            first_bad.alias("first_bad_line"),
            first_error.alias("error"),
        )
        .withColumn("accepted", F.col("error").isNull())
    )


def accepted_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Validated lines of accepted uploads."""
    ok = verdicts.filter(F.col("accepted")).select("upload_id")
    return validate_catalog_lines(lines.join(ok, "upload_id", "left_semi"))


def load_products(accepted: DataFrame, products: DataFrame, last_id: int | None = None) -> DataFrame:
    """New products: one per accepted line, ids after ``last_id`` (the largest stored
    id by default) in ``(upload_id, line_no)`` order."""
    return with_new_ids(
        accepted.select("upload_id", "line_no", "name", "price"),
        ["upload_id", "line_no"],
        max_id(products) if last_id is None else last_id,
    ).select("id", "upload_id", "line_no", "name", "price")


def explode_categories(validated: DataFrame) -> DataFrame:
    """One row per category mention of a three-field line, stripped, case kept."""
    return validated.filter(F.col("category_list").isNotNull()).select(
        "upload_id", "line_no",
        F.posexplode(F.split(F.col("category_list"), r"\|", -1)).alias("pos", "raw"),
    ).select("upload_id", "line_no", F.col("pos").cast("int").alias("pos"),
             strip_space(F.col("raw")).alias("category"))


def upsert_categories(mentions: DataFrame, categories: DataFrame) -> DataFrame:
    """Stored categories plus one new row per unseen case-folded name.

    A new name is spelled as its first mention in ``(upload_id, line_no, pos)``
    order and numbered after the largest stored id in that order.
    """
    known = categories.select(fold(F.col("name")).alias("folded")).distinct()
    first = (
        mentions.withColumn("folded", fold(F.col("category")))
        .join(known, "folded", "left_anti")
        .groupBy("folded")
        .agg(F.min(F.struct("upload_id", "line_no", "pos", "category")).alias("first"))
        .select("first.*")
    )
    new = with_new_ids(first, ["upload_id", "line_no", "pos"], max_id(categories)).select(
        "id", F.col("category").alias("name")
    )
    return categories.select("id", "name").unionByName(new)


def link_product_categories(
    mentions: DataFrame,
    new_products: DataFrame,
    categories: DataFrame,
    product_categories: DataFrame,
    last_id: int | None = None,
) -> DataFrame:
    """One link per mention on an accepted line, numbered in mention order after
    ``last_id`` (the largest stored id by default).

    ``categories`` is the upserted table; a mention links to the lowest id
    whose case-folded name equals its own.
    """
    lookup = categories.groupBy(fold(F.col("name")).alias("folded")).agg(
        F.min("id").alias("category_id")
    )
    linked = (
        mentions.withColumn("folded", fold(F.col("category")))
        .join(new_products.select("upload_id", "line_no", F.col("id").alias("product_id")),
              ["upload_id", "line_no"])
        .join(lookup, "folded")
        .select("product_id", "category_id", "upload_id", "line_no", "pos")
    )
    return with_new_ids(
        linked, ["upload_id", "line_no", "pos"], max_id(product_categories) if last_id is None else last_id
    ).select("id", "product_id", "category_id", "upload_id", "line_no", "pos")


def catalog_upload_serial(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Judge uploads one after another in ``upload_id`` order.

    Rule 3 also compares names with every line of uploads accepted earlier.
    Acceptance is decided in rounds over the small set of names that occur in
    two or more uploads: an undecided upload is rejected once an earlier
    accepted upload shares one of its names, and accepted once no earlier
    upload sharing a name is still undecided.  The smallest undecided upload
    is always decided, so the rounds end; each round's state is written to the
    checkpoint folder, which cuts the lineage of the loop.
    Names are never paired up per group, only reduced to the first upload
    holding them.
    """
    # Names, verdicts and errors are all taken from the judged lines.
    judged = materialize(judge_lines(lines, products).select(
        "upload_id", "line_no", "name", "folded_name", "error"
    ))
    names = judged.filter(F.col("name").isNotNull()).select("upload_id", "folded_name").distinct()
    contested = (
        names.groupBy("folded_name").agg(F.count(F.lit(1)).alias("k"))
        .filter(F.col("k") >= 2).select("folded_name")
    )
    edges = materialize(names.join(contested, "folded_name", "left_semi"))
    in_contest = edges.select("upload_id").distinct().withColumn("contested", F.lit(True))
    status = (
        judged.groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("n_lines"),
             F.max(F.col("error").isNotNull()).alias("has_error"))
        .join(in_contest, "upload_id", "left")
        .select(
            "upload_id", "n_lines",
            F.when(F.col("has_error"), F.lit("R"))
            .when(F.col("contested").isNull(), F.lit("A"))
            .otherwise(F.lit("U")).alias("status"),
        )
    )
    while True:
        status = materialize(status)
        if status.filter(F.col("status") == "U").isEmpty():
            break
        tagged = edges.join(status.select("upload_id", "status"), "upload_id")
        per_name = tagged.groupBy("folded_name").agg(
            F.min(F.when(F.col("status") == "A", F.col("upload_id"))).alias("first_a"),
            F.min(F.when(F.col("status") == "U", F.col("upload_id"))).alias("first_u"),
        )
        per_upload = (
            tagged.filter(F.col("status") == "U")
            .join(per_name, "folded_name")
            .groupBy("upload_id")
            .agg(
                F.max(F.coalesce(F.col("first_a") < F.col("upload_id"), F.lit(False))).alias("blocked"),
                F.max(F.coalesce(F.col("first_u") < F.col("upload_id"), F.lit(False))).alias("waiting"),
            )
        )
        status = status.join(per_upload, "upload_id", "left").select(
            "upload_id", "n_lines",
            F.when(
                F.col("status") == "U",
                F.when(F.col("blocked"), F.lit("R"))
                .when(~F.col("waiting"), F.lit("A"))
                .otherwise(F.lit("U")),
            ).otherwise(F.col("status")).alias("status"),
        )
    first_accepted = (
        edges.join(status.filter(F.col("status") == "A").select("upload_id"), "upload_id", "left_semi")
        .groupBy("folded_name").agg(F.min("upload_id").alias("first_a"))
    )
    errors = (
        judged.join(first_accepted, "folded_name", "left")
        .withColumn(
            "error",
            F.coalesce(
                F.col("error"),
                F.when(F.col("first_a") < F.col("upload_id"), message(EXISTING_NAME_ERROR, F.col("name"))),
            ),
        )
    )
    _, first_error = _first_failure(F.col("error"), F.col("line_no"))
    per_upload_error = errors.groupBy("upload_id").agg(first_error.alias("error"))
    accepted = F.col("status") == "A"
    return status.join(per_upload_error, "upload_id").select(
        "upload_id",
        accepted.alias("accepted"),
        F.when(~accepted, F.col("error")).alias("error"),
        F.when(accepted, F.col("n_lines")).otherwise(F.lit(0)).cast("bigint").alias("n_added"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the catalog queries.

_STRIP_SQL = f"'^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$'"

CHECKED_LINES_CTE = f"""
parts AS (
  SELECT upload_id, line_no, string_split(line, ',') AS f FROM catalog_lines
), v AS (
  SELECT upload_id, line_no, len(f) = 3 AS three,
         CASE WHEN len(f) = 3 THEN f[1] END AS category_list,
         CASE WHEN len(f) = 3 THEN f[2] END AS name,
         CASE WHEN len(f) = 3 THEN regexp_replace(f[3], {_STRIP_SQL}, '', 'g') END AS pt
  FROM parts
), pv AS (
  SELECT *, CASE WHEN three AND regexp_full_match(pt, '{DECIMAL_PATTERN}')
                  AND NOT coalesce(try_cast(pt AS DOUBLE) < 0, FALSE)
             THEN try_cast(pt AS DECIMAL(18,2)) END AS pval
  FROM v
), checked AS (
  SELECT upload_id, line_no, category_list, name,
         CASE WHEN NOT three THEN 'Incorrect number of values on line ' || line_no || '.'
              WHEN pval IS NULL THEN 'Incorrect price on line ' || line_no || '.' END AS error,
         CASE WHEN three THEN pval END AS price
  FROM pv
), stored AS (
  SELECT lower(name) AS folded_name, min(id) AS existing_id FROM products GROUP BY 1
), judged AS (
  SELECT c.*, s.existing_id,
         coalesce(c.error, CASE WHEN s.existing_id IS NOT NULL
                                THEN 'Product ' || c.name || ' already exists.' END) AS line_error
  FROM checked c LEFT JOIN stored s ON s.folded_name = lower(c.name)
), verdicts AS (
  SELECT upload_id, CAST(count(*) AS BIGINT) AS n_lines,
         min(CASE WHEN line_error IS NOT NULL THEN line_no END) AS first_bad_line,
         arg_min(line_error, CASE WHEN line_error IS NOT NULL THEN line_no END) AS error
  FROM judged GROUP BY upload_id
), accepted AS (
  SELECT j.upload_id, j.line_no, j.category_list, j.name, j.price
  FROM judged j JOIN verdicts v USING (upload_id) WHERE v.error IS NULL
), new_products AS (
  SELECT (SELECT coalesce(max(id), 0) FROM products)
           + row_number() OVER (ORDER BY upload_id, line_no) AS id, upload_id, line_no, name, price
  FROM accepted
), split_mentions AS (
  SELECT upload_id, line_no, string_split(category_list, '|') AS l FROM accepted
), mentions AS (
  SELECT upload_id, line_no, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos,
         regexp_replace(unnest(l), {_STRIP_SQL}, '', 'g') AS category
  FROM split_mentions
), new_categories AS (
  SELECT arg_min(category, row(upload_id, line_no, pos)) AS name,
         min(row(upload_id, line_no, pos)) AS first
  FROM mentions WHERE lower(category) NOT IN (SELECT lower(name) FROM categories)
  GROUP BY lower(category)
), upserted AS (
  SELECT id, name FROM categories
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM categories) + row_number() OVER (ORDER BY first) AS id, name
  FROM new_categories
), lookup AS (
  SELECT lower(name) AS folded, min(id) AS category_id FROM upserted GROUP BY 1
)
"""

CATALOG_LINE_VALIDATION_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT upload_id, line_no, category_list, name,
       CASE WHEN error IS NULL THEN price END AS price, error FROM checked
"""

CATALOG_EXISTING_NAMES_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT upload_id, line_no, name, existing_id,
       CASE WHEN existing_id IS NOT NULL THEN 'Product ' || name || ' already exists.' END AS error
FROM judged WHERE name IS NOT NULL
"""

CATALOG_UPLOAD_VERDICTS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT upload_id, n_lines, first_bad_line, error, error IS NULL AS accepted FROM verdicts
"""

CATALOG_NEW_PRODUCTS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT id, upload_id, line_no, name, price FROM new_products
"""

CATALOG_CATEGORY_MENTIONS_SQL = f"""
WITH {CHECKED_LINES_CTE}, all_split AS (
  SELECT upload_id, line_no, string_split(category_list, '|') AS l FROM checked
  WHERE category_list IS NOT NULL
)
SELECT upload_id, line_no, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos,
       regexp_replace(unnest(l), {_STRIP_SQL}, '', 'g') AS category
FROM all_split
"""

CATALOG_CATEGORY_UPSERT_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT id, name FROM upserted
"""

CATALOG_PRODUCT_LINKS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT (SELECT coalesce(max(id), 0) FROM product_categories)
         + row_number() OVER (ORDER BY m.upload_id, m.line_no, m.pos) AS id,
       np.id AS product_id, lk.category_id, m.upload_id, m.line_no, m.pos
FROM mentions m JOIN new_products np USING (upload_id, line_no)
JOIN lookup lk ON lk.folded = lower(m.category)
"""

CATALOG_UPLOAD_JOB_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT upload_id, n_lines, error, CASE WHEN error IS NULL THEN n_lines ELSE 0 END AS n_added
FROM verdicts
"""
