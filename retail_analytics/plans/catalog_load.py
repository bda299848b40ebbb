"""Catalog load queries and the catalog upload job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics import load_store
from retail_analytics.operators import catalog, name_matching
from retail_analytics.session import new_run_dir
from retail_analytics.sources.snapshots import materialize, write_snapshot
from retail_analytics.sources.tables import read_table, write_extended


def _lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "catalog_lines")


def catalog_line_validation(spark: SparkSession, source: str) -> DataFrame:
    """Field-count and price check of every uploaded line."""
    return catalog.validate_catalog_lines(_lines(spark, source))


def catalog_existing_names(spark: SparkSession, source: str) -> DataFrame:
    """Uploaded lines naming a product that is already stored."""
    products = read_table(spark, source, "products")
    return catalog.flag_existing_products(catalog.validate_catalog_lines(_lines(spark, source)), products)


def catalog_upload_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Per-upload verdict: first failing line and its error."""
    return catalog.catalog_upload_verdicts(_lines(spark, source), read_table(spark, source, "products"))


def catalog_category_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Stripped category names of every three-field line."""
    return catalog.explode_categories(catalog.validate_catalog_lines(_lines(spark, source)))


class CatalogLoad:
    """Every output of one catalog load, computed once.

    With ``materialized`` the verdicts and the accepted lines are written
    once to the checkpoint folder, so the several outputs of a job do not
    each re-validate every line.
    """

    def __init__(self, spark: SparkSession, source: str, materialized: bool = False):
        store = load_store(spark, source)
        lines = _lines(spark, source)
        self.store = store
        self.verdicts = catalog.catalog_upload_verdicts(lines, store.products)
        if materialized:
            self.verdicts = materialize(self.verdicts)
        accepted = catalog.accepted_lines(lines, self.verdicts)
        if materialized:
            accepted = materialize(accepted)
        self.new_products = catalog.load_products(accepted, store.products)
        mentions = catalog.explode_categories(accepted)
        self.categories = catalog.upsert_categories(mentions, store.categories)
        self.new_links = catalog.link_product_categories(
            mentions, self.new_products, self.categories, store.product_categories
        )


def catalog_new_products(spark: SparkSession, source: str) -> DataFrame:
    """New products from accepted uploads, with new ids."""
    store = load_store(spark, source)
    lines = _lines(spark, source)
    verdicts = catalog.catalog_upload_verdicts(lines, store.products)
    return catalog.load_products(catalog.accepted_lines(lines, verdicts), store.products)


def catalog_category_upsert(spark: SparkSession, source: str) -> DataFrame:
    """The category table after loading accepted uploads."""
    store = load_store(spark, source)
    lines = _lines(spark, source)
    verdicts = catalog.catalog_upload_verdicts(lines, store.products)
    mentions = catalog.explode_categories(catalog.accepted_lines(lines, verdicts))
    return catalog.upsert_categories(mentions, store.categories)


def catalog_product_links(spark: SparkSession, source: str) -> DataFrame:
    """Links from new products to the categories named on their lines."""
    return CatalogLoad(spark, source).new_links


def catalog_upload_serial(spark: SparkSession, source: str) -> DataFrame:
    """Uploads applied one after another in upload id order."""
    return catalog.catalog_upload_serial(_lines(spark, source), read_table(spark, source, "products"))


def catalog_upload_job(spark: SparkSession, source: str) -> DataFrame:
    """Load a batch of uploads and write products, categories, links, verdicts.

    Everything goes to a new run folder: ``verdicts``, ``new_products``,
    ``new_links`` and ``categories`` (the whole upserted table), and under ``store``
    the three tables with old and new rows.  Rejected uploads contribute nothing.  Each output is
    written once and the next step reads the written copy.
    """
    store = load_store(spark, source)
    lines = _lines(spark, source)
    out = new_run_dir(spark, "catalog_upload_job")
    judged = write_snapshot(catalog.catalog_upload_verdicts(lines, store.products), f"{out}/judged")
    accepted = materialize(catalog.accepted_lines(lines, judged))
    new_products = write_snapshot(catalog.load_products(accepted, store.products), f"{out}/new_products")
    mentions = materialize(catalog.explode_categories(accepted))
    categories = write_snapshot(catalog.upsert_categories(mentions, store.categories), f"{out}/categories")
    new_links = write_snapshot(
        catalog.link_product_categories(mentions, new_products, categories, store.product_categories),
        f"{out}/new_links",
    )
    added = categories.join(store.categories.select("id"), "id", "left_anti")
    write_extended(store, f"{out}/store", products=new_products, categories=added, product_categories=new_links)
    verdicts = judged.select(
        "upload_id", "n_lines", "error",
        F.when(F.col("accepted"), F.col("n_lines")).otherwise(F.lit(0)).cast("bigint").alias("n_added"),
    )
    return write_snapshot(verdicts, f"{out}/verdicts")


def uploaded_name_search(spark: SparkSession, source: str) -> DataFrame:
    """For every uploaded product name the stored products whose names contain it."""
    return name_matching.names_containing(
        name_matching.uploaded_names(_lines(spark, source)), read_table(spark, source, "products"))
