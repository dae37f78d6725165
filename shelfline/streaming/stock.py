"""Streaming stock aggregations. No watermark is set because rows that arrive years late must still be counted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_sub,
    sha2,
    to_date,
    to_json,
    unhex,
    weekday,
    when,
)

from shelfline.functions.aggregates import total
from shelfline.functions.text import fold, fold_or_empty
from shelfline.operators.joins import anti_join, flag_matches, keep_matches
from shelfline.plans.audit import (
    get_active_descriptions,
    filter_auditable_stock,
    filter_in_stock,
    get_listed_codes,
)
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.stored_table import (
    StoredTable,
    build_indexed_table,
    refresh_derived_table,
    get_schema_ddl,
)
from shelfline.storage.scratch import stash
from shelfline.streaming.batches import LiveTable, deduplicate_stream, start_stream

UNLISTED_SCHEMA = "style string, units bigint, stock_rows bigint, stores bigint"
WEEKS_SCHEMA = "week_start date, mkt_group string, stock_rows bigint, units bigint, unlisted_units bigint"
WEEK_KEY = ["week_start", "mkt_group"]


def watch_unlisted_stock(
    sku_report: DataFrame,
    styles: DataFrame,
    listed_styles: DataFrame,
    folder: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> LiveTable:
    """Maintain ``<folder>/unlisted``, a table of the sellable, unlisted styles that have stock on hand.

    The streaming state is a running balance per style, description and store. A style is removed
    from the table when its total falls to zero and reinserted when the total is positive again.
    """
    unlisted_index = build_indexed_table(
        anti_join(
            get_active_descriptions(styles, rules), get_listed_codes(listed_styles)
        ),
        "style",
    )
    running_balances = (
        filter_auditable_stock(sku_report, rules)
        .groupBy(
            fold("style").alias("style"),
            fold("description").alias("description"),
            "store_id",
        )
        .agg(F.sum("qoh").alias("units"), count("*").alias("stock_rows"))
    )
    make_style_table = partial(StoredTable, styles.sparkSession, lookup=["style"])
    balances_table = make_style_table(
        f"{folder}/balances",
        get_schema_ddl(running_balances),
        key=["style", "description", "store_id"],
    )
    unlisted_table = make_style_table(
        f"{folder}/unlisted", UNLISTED_SCHEMA, key=["style"]
    )

    def aggregate_by_style(df: DataFrame) -> DataFrame:
        totals = df.groupBy("style").agg(
            F.sum("units").alias("units"),
            F.sum("stock_rows").alias("stock_rows"),
            count_distinct("store_id").alias("stores"),
        )
        return filter_in_stock(totals)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        updated_balances = keep_matches(
            batch, unlisted_index.read(batch.select("style"))
        )
        refresh_derived_table(
            balances_table,
            stash(updated_balances),
            unlisted_table,
            aggregate_by_style,
            load_id,
        )

    return LiveTable(
        start_stream(running_balances, process_batch, folder, every), unlisted_table
    )


def count_weekly_arrivals(
    sku_report: DataFrame,
    listed_styles: DataFrame,
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain ``<folder>/weeks``, a table of newly received stock counts per week and market group.

    Duplicate rows are counted once. To keep long text columns out of the streaming state, it holds
    only a SHA-256 digest of each row and the few columns needed for the aggregation.
    """
    listed_index = build_indexed_table(get_listed_codes(listed_styles), "style")
    received_date = to_date("first_rcvd")
    row_json = to_json(
        array(*(col(name).cast("string") for name in sku_report.columns))
    )
    receipts = sku_report.dropna(subset=["first_rcvd"]).select(
        unhex(sha2(row_json, 256)).alias("digest"),
        date_sub(received_date, weekday(received_date)).alias("week_start"),
        fold_or_empty("of2").alias("mkt_group"),
        fold("style").alias("style"),
        "qoh",
    )
    make_weekly_table = partial(
        StoredTable, listed_styles.sparkSession, lookup=WEEK_KEY
    )
    increments_table = make_weekly_table(f"{folder}/increments", WEEKS_SCHEMA)
    weeks_table = make_weekly_table(f"{folder}/weeks", WEEKS_SCHEMA, key=WEEK_KEY)

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        sums = (
            total(name).alias(name)
            for name in ("stock_rows", "units", "unlisted_units")
        )
        return df.groupBy(*WEEK_KEY).agg(*sums)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        style_totals = batch.groupBy(*WEEK_KEY, "style").agg(
            count("*").alias("stock_rows"), F.sum("qoh").alias("units")
        )
        flagged = flag_matches(
            style_totals, listed_index.read(batch.select("style")), "is_listed"
        )
        with_unlisted_units = flagged.withColumn(
            "unlisted_units", when(~col("is_listed"), col("units"))
        )
        refresh_derived_table(
            increments_table,
            stash(aggregate_by_week(with_unlisted_units)),
            weeks_table,
            aggregate_by_week,
            load_id,
        )

    return LiveTable(
        start_stream(deduplicate_stream(receipts), process_batch, folder, every),
        weeks_table,
    )
