"""Parse and query the provider's directory, which maps tickers to company identifiers (CIKs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    map_values,
    max_by,
    octet_length,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.types import MapType

from ledgerwind.frames import skew_safe_join, with_columns_evaluated_once, materialize
from ledgerwind.functions.json_values import (
    read_fields,
    to_untyped_schema,
    with_parsed_json,
)
from ledgerwind.functions.text import padded_cik
from ledgerwind.operators.components import connected_components
from ledgerwind.schemas import VARIANT, LONG, TEXT, schema

_PAGE_SCHEMA = MapType(TEXT, VARIANT)
_ENTRY_SCHEMA = schema(ticker=TEXT, cik_str=LONG)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page into its valid ``entries``, or a failure ``reason`` if it has none.

    The functions below accept either raw or parsed pages, so a job only needs to parse them once.
    """
    if "entries" in pages_df.columns:
        return pages_df

    def parse_entry(entry: Column, position: Column) -> Column:
        fields = read_fields(entry, _ENTRY_SCHEMA)
        is_valid = fields["ticker"].isNotNull() & fields["cik_str"].isNotNull()
        return when(
            is_valid,
            struct(
                position.alias("place"),
                *(value.alias(name) for name, value in fields.items()),
            ),
        )

    entries = transform(
        transform(
            map_values("parsed"),
            lambda raw: raw.try_cast(to_untyped_schema(_ENTRY_SCHEMA)),
        ),
        parse_entry,
    )
    reason = (
        when(coalesce(octet_length("body"), lit(0)) == 0, "empty")
        .when(~col("is_json"), "not_json")
        .when(~col("fits"), "not_object")
        .when(array_size("entries") == 0, "no_entries")
    )
    parsed_df = with_parsed_json(pages_df, col("body"), _PAGE_SCHEMA)
    with_entries_df = with_columns_evaluated_once(
        parsed_df, entries=when(col("fits"), array_compact(entries))
    )
    return with_entries_df.select(
        "page_id", "fetched_at", "entries", reason.alias("reason")
    )


def find_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages that have no valid entries, with the failure ``reason``."""
    return parse_pages(pages_df).filter(col("reason").isNotNull()).drop("entries")


def extract_directory_entries(pages_df: DataFrame) -> DataFrame:
    """Return every entry with a string ``ticker`` and an integer ``cik_str``. ``place`` is its index on the page."""
    return parse_pages(pages_df).select("page_id", "fetched_at", inline("entries"))


def build_ticker_directory(pages_df: DataFrame) -> DataFrame:
    """Map each ticker to its zero-padded CIK. Tickers can be reassigned, so the latest entry is used."""
    latest_cik = max_by("cik_str", struct("fetched_at", "page_id", "place"))
    return (
        extract_directory_entries(pages_df)
        .groupBy("ticker")
        .agg(padded_cik(latest_cik).alias("cik"), count("*").alias("entries"))
    )


def get_watched_tickers(watchlist_df: DataFrame) -> DataFrame:
    """Return the distinct watchlist tickers without normalizing them."""
    return watchlist_df.select("ticker").distinct()


def resolve_cik(watchlist_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Look up each watched ticker by its upper-case form. Unmatched tickers are kept with a null ``cik``."""
    lookup_df = directory_df.select(col("ticker").alias("listed"), "cik")
    return (
        get_watched_tickers(watchlist_df)
        .join(lookup_df, upper("ticker") == col("listed"), "left")
        .select("ticker", "cik", col("cik").isNotNull().alias("resolved"))
    )


def build_identity_groups(entries_df: DataFrame) -> DataFrame:
    """Group the tickers and CIKs that are linked by directory entries, directly or transitively."""
    edges_df = materialize(
        entries_df.select("ticker", col("cik_str").alias("node")).distinct()
    )
    # Replacing each ticker with its minimum CIK reduces the graph to just the reassignments.
    min_ciks_df = edges_df.groupBy("ticker").agg(F.min("node").alias("home"))
    roots_df = connected_components(
        skew_safe_join(edges_df, min_ciks_df, ["ticker"]), "node", "home"
    )

    grouped_df = edges_df.join(roots_df, "node", "left").withColumn(
        "group_cik", coalesce("root", "node")
    )
    group_sizes_df = grouped_df.groupBy("group_cik").agg(
        count_distinct("ticker").alias("group_tickers"),
        count_distinct("node").alias("group_ciks"),
    )
    members_df = grouped_df.select("ticker", "group_cik").distinct()
    return skew_safe_join(members_df, group_sizes_df, ["group_cik"]).select(
        "ticker", "group_cik", "group_tickers", "group_ciks"
    )
