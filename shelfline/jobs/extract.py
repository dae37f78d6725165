"""Publish staging files from the POS tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.csv import QUOTE_ALL
from shelfline.layouts import STAGING_HEADERS
from shelfline.plans.extract import (
    extract_all_stores,
    extract_styles,
    number_staging,
    staging_order,
)
from shelfline.plans.packs import merge_packs
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.csv_files import publish_csv, write_csv_per_group
from shelfline.sources.database import DatabaseSettings, fetch_for_extract
from shelfline.storage import folders
from shelfline.storage.scratch import stash, work_folder


def export_staging(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    style_list: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the staging CSV at ``output`` with the listed styles, sorted and fully quoted.

    Returns the staging rows with their ``row_num``.
    """
    staging = number_staging(
        extract_styles(tickets, styles, sku_lookups, style_list, rules)
    )
    publish_csv(staging, STAGING_HEADERS, output, QUOTE_ALL, always_titles=False)
    return staging


def export_merged_packs(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    style_list: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``export_staging``, but merge each family of pack sizes into one product."""
    staging = merge_packs(
        number_staging(extract_styles(tickets, styles, sku_lookups, style_list, rules))
    )
    publish_csv(staging, STAGING_HEADERS, output, QUOTE_ALL, always_titles=False)
    return staging


def export_from_database(
    settings_file: str, style_list: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``export_staging``, but read directly from the POS database configured in ``settings_file``."""
    relations = fetch_for_extract(
        style_list.sparkSession, DatabaseSettings.from_file(settings_file), rules
    )
    return export_staging(*relations, style_list, output, rules)


def export_store_catalogs(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    output: str,
    stores: Sequence[int] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the staging CSV partition ``<output>/store_id=<n>`` for the given stores (default: all).

    All stores are extracted and written together. Each partition is then published separately, so other
    stores' partitions are untouched. A store with no remaining sellable items gets an empty CSV.
    Returns the staging rows with their ``store_id``.
    """
    spark = tickets.sparkSession
    if stores:
        tickets = tickets.filter(col("store_id").isin(list(stores)))
    staging = stash(extract_all_stores(tickets, styles, sku_lookups, rules))

    with work_folder(spark, output) as work_path:
        write_csv_per_group(
            staging,
            STAGING_HEADERS,
            "store_id",
            staging_order(),
            f"{work_path}/stores",
            QUOTE_ALL,
        )
        written_partitions = _list_store_partitions(spark, f"{work_path}/stores")
        expected_partitions = {
            f"store_id={store}" for store in stores
        } or _list_store_partitions(spark, output)
        for partition in sorted(written_partitions | expected_partitions):
            version_path = folders.get_next_version_path(spark, f"{output}/{partition}")
            if partition in written_partitions:
                folders.rename_folder(
                    spark, f"{work_path}/stores/{partition}", version_path
                )
            folders.mark_finished(spark, version_path)
    return staging


def _list_store_partitions(spark: SparkSession, folder: str) -> set[str]:
    return {
        name
        for name in folders.list_child_names(spark, folder)
        if name.startswith("store_id=")
    }
