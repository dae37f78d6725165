"""Read the POS relations from a relational database over JDBC."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.pos import is_upc
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.tables import conform_to_schema
from shelfline.storage.scratch import stash

# Default numeric partition column for parallel JDBC reads of each relation.
PARTITION_COLUMNS = {
    "styles": "style_id",
    "tickets": "sku_id",
    "sku_lookups": "sku_id",
    "sku_report": "sku_id",
}


@dataclass(frozen=True)
class DatabaseSettings:
    """Connection settings for the POS database.

    Attributes:
        url: The JDBC URL.
        options: Additional Spark JDBC options or connection properties, such as ``user``.
        password_variable: The environment variable that holds the password, if any.
        tables: Table name overrides, keyed by relation.
        split_columns: Numeric partition column overrides for relations whose default column is skewed.
        connections: The maximum number of concurrent connections per read.
        shards: The shard names for each sharded relation, substituted for ``{shard}`` in ``url``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    password_variable: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    shards: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str | Path) -> DatabaseSettings:
        """Load settings from a JSON file. Raises ``FileNotFoundError`` if the file is missing."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8-sig")))


def read_relation(
    spark: SparkSession, settings: DatabaseSettings, relation: str
) -> DataFrame:
    """Read one POS relation, partitioned by shard and ID range. Filters and projections are pushed down."""
    urls = [
        settings.url.replace("{shard}", shard)
        for shard in settings.shards.get(relation, ())
    ] or [settings.url]
    connections_per_shard = max(1, settings.connections // len(urls))
    shard_dfs = (
        _read_partitioned(
            spark,
            replace(settings, url=url, connections=connections_per_shard),
            relation,
        )
        for url in urls
    )
    df = conform_to_schema(reduce(DataFrame.unionByName, shard_dfs), relation)
    return df.coalesce(settings.connections) if len(urls) > settings.connections else df


def fetch_relation(
    spark: SparkSession,
    settings: DatabaseSettings,
    relation: str,
    store_ids: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fetch a relation, filtering ``sku_lookups`` to UPCs and ``tickets`` to ``store_ids``, if any are given.

    These numeric filters are pushed down. String filters run in Spark because the database's collation may
    differ. The result is read once and materialized, since a live database could change between scans.
    """
    df = read_relation(spark, settings, relation)
    if relation == "tickets" and store_ids:
        df = df.filter(col("store_id").isin(list(store_ids)))
    return stash(df.filter(is_upc(rules)) if relation == "sku_lookups" else df)


def fetch_for_extract(
    spark: SparkSession, settings: DatabaseSettings, rules: Rules = DEFAULT_RULES
) -> list[DataFrame]:
    """Fetch the tickets, styles and SKU lookups for the source store's extract, with only the required columns."""
    tickets, sku_lookups = (
        fetch_relation(spark, settings, name, [rules.store_id], rules)
        for name in ("tickets", "sku_lookups")
    )
    return [
        tickets,
        stash(
            read_relation(spark, settings, "styles").select("style_id", "status_finish")
        ),
        sku_lookups,
    ]


def _read_partitioned(
    spark: SparkSession, settings: DatabaseSettings, relation: str
) -> DataFrame:
    table = settings.tables.get(relation, relation)
    reader = _create_jdbc_reader(spark, settings).option("dbtable", table)
    if settings.connections == 1:
        return reader.load()

    column = settings.split_columns.get(relation, PARTITION_COLUMNS[relation])
    bounds_query = (
        f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
    )
    lower_bound, upper_bound = (
        _create_jdbc_reader(spark, settings)
        .option("query", bounds_query)
        .load()
        .collect()[0]
    )
    if lower_bound is not None:
        reader = reader.options(
            partitionColumn=column,
            lowerBound=int(lower_bound),
            upperBound=int(upper_bound),
            numPartitions=settings.connections,
        )
    return reader.load()


def _create_jdbc_reader(
    spark: SparkSession, settings: DatabaseSettings
) -> DataFrameReader:
    options = {
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **settings.options,
        "url": settings.url,
    }
    if settings.password_variable:
        options["password"] = os.environ[settings.password_variable]
    return spark.read.format("jdbc").options(**options)
