"""Flatten filing documents, which nest lists of facts by concept and then by unit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    flatten,
    lit,
    map_values,
    posexplode,
    transform,
    try_variant_get,
    when,
)

from ledgerwind.frames import with_join_hint, with_columns_evaluated_once, materialize
from ledgerwind.functions.casts import matches_pattern
from ledgerwind.functions.json_values import read_as
from ledgerwind.operators.ordering import keep_first_per_key
from ledgerwind.operators.responses import (
    FILING_VALIDATION_SCHEMA,
    count_concepts,
    extract_concepts,
    is_valid,
    parse_filing_responses,
)
from ledgerwind.schemas import FILING_RECORD, LONG, TEXT

ANNUAL_FORM = "10-K"
# Maps each record column to its JSON key in a fact.
_FACT_JSON_KEYS = {
    "period_end": "end",
    "value": "val",
    "filed_date": "filed",
    "form_type": "form",
    "fiscal_year": "fy",
    "fiscal_period": "fp",
    "frame": "frame",
}


def get_latest_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return each company's latest valid response. It contains the full history, so older ones are redundant."""
    return keep_first_per_key(
        validated_df.filter(is_valid()),
        ["cik"],
        [desc("fetched_at"), desc("response_id")],
    )


def get_latest_documents(responses_df: DataFrame) -> DataFrame:
    """Return the ``cik``, ``response_id`` and parsed ``document`` of each company's latest valid response.

    Responses are selected using only the validation schema and ids, so just those are fully parsed, after any shuffle.
    """
    validated_df = parse_filing_responses(
        responses_df, FILING_VALIDATION_SCHEMA
    ).select("cik", "response_id", "fetched_at", "verdict")
    latest_ids_df = with_join_hint(
        materialize(get_latest_valid_responses(validated_df).select("response_id"))
    )
    latest_df = responses_df.join(latest_ids_df, "response_id", "left_semi")
    return parse_filing_responses(latest_df).select("cik", "response_id", "document")


def _parse_cik(value: Column) -> Column:
    """Parse a CIK, which providers send as either a number or a zero-padded string."""
    text = read_as(value, TEXT)
    return coalesce(
        read_as(value, LONG), when(matches_pattern(text, r"\d+"), text.try_cast(LONG))
    )


def _extract_units(concept: Column) -> Column:
    return try_variant_get(concept, "$.units", "map<string, array<variant>>")


def _extract_fact_field(fact: Column, name: str) -> Column:
    data_type = FILING_RECORD[name].dataType
    value = read_as(
        try_variant_get(fact, f"$.{_FACT_JSON_KEYS[name]}", "variant"), data_type
    )
    return coalesce(value, lit("")) if data_type == TEXT else value


def _count_annual_facts(facts: Column) -> Column:
    return array_size(
        F.filter(
            facts, lambda fact: _extract_fact_field(fact, "form_type") == ANNUAL_FORM
        )
    )


def count_facts() -> Column:
    """Count the facts in a document across all concepts and units."""
    fact_lists = flatten(
        array_compact(
            transform(
                map_values(extract_concepts()),
                lambda concept: map_values(_extract_units(concept)),
            )
        )
    )
    return array_size(flatten(array_compact(fact_lists))).cast("long")


def explode_fact_lists(
    documents_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row of ``facts`` per document, ``metric`` and ``unit``. Empty nesting levels produce a row of nulls."""
    concepts_df = documents_df.select(
        *passthrough_cols, explode_outer(extract_concepts()).alias("metric", "concept")
    )
    return concepts_df.select(
        *passthrough_cols,
        "metric",
        explode_outer(_extract_units(col("concept"))).alias("unit", "facts"),
    )


def join_concept_catalog(
    fact_lists_df: DataFrame, catalog_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join fact lists to the catalog on concept and unit, adding the catalog's ``label``."""
    return fact_lists_df.join(
        catalog_df.select("metric", "unit", "label"), ["metric", "unit"], how
    )


def flatten_financials(
    documents_df: DataFrame, catalog_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one record per fact of a catalogued concept, preceded by ``passthrough_cols`` and its ``position``.

    The catalog is joined before the fact lists are exploded, so uncatalogued facts never become rows.
    """
    with_entity_df = with_columns_evaluated_once(
        documents_df,
        cik=_parse_cik(col("document.cik")).cast("string"),
        entity_name=coalesce(read_as(col("document.entityName"), TEXT), lit("Unknown")),
    )
    fact_lists_df = join_concept_catalog(
        explode_fact_lists(with_entity_df, [*passthrough_cols, "cik", "entity_name"]),
        catalog_df,
    )
    return fact_lists_df.select(
        "*", posexplode("facts").alias("position", "fact")
    ).select(
        *passthrough_cols,
        "position",
        "cik",
        "entity_name",
        "metric",
        "label",
        *(
            _extract_fact_field(col("fact"), name).alias(name)
            for name in _FACT_JSON_KEYS
        ),
    )


def filter_annual_filings(records_df: DataFrame) -> DataFrame:
    """Keep the records from original annual reports, dropping amendments and quarterly reports."""
    return records_df.filter(col("form_type") == ANNUAL_FORM)


def count_document_contents(
    documents_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Count the concepts received and the annual facts kept by ingestion per ``cik``. Expects one document per ``cik``."""
    fact_lists_df = explode_fact_lists(
        documents_df.withColumn("concepts_received", count_concepts()),
        ["cik", "concepts_received"],
    )
    ingested_count = when(col("label").isNotNull(), _count_annual_facts(col("facts")))
    labelled_df = join_concept_catalog(fact_lists_df, catalog_df, "left")
    return labelled_df.groupBy("cik", "concepts_received").agg(
        F.sum(ingested_count).alias("rows_kept")
    )


def summarize_ingestion(
    companies_df: DataFrame, counts_df: DataFrame, join_key: str = "cik"
) -> DataFrame:
    """Return the ingestion outcome for every watched company, with zero counts where ``counts_df`` has no match."""
    outcome = (
        when(col("cik").isNull(), "unknown_ticker")
        .when(col("concepts_received").isNull(), "no_document")
        .otherwise("loaded")
    )
    count_cols = ["concepts_received", "rows_kept"]
    joined_df = companies_df.join(counts_df, join_key, "left")
    return joined_df.select(
        "ticker", "cik", outcome.alias("outcome"), *count_cols
    ).fillna(0, count_cols)


def compute_concept_coverage(
    documents_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Count the companies and facts for each concept and unit, and flag whether it is in the catalog."""
    reported_df = (
        explode_fact_lists(documents_df, [])
        .filter(array_size("facts") > 0)
        .select(
            "metric",
            "unit",
            array_size("facts").alias("all"),
            _count_annual_facts(col("facts")).alias("annual"),
        )
        .groupBy("metric", "unit")
        .agg(
            count("*").alias("companies"),
            F.sum("all").alias("facts"),
            F.sum("annual").alias("annual_facts"),
        )
    )
    count_cols = ["companies", "facts", "annual_facts"]
    return (
        join_concept_catalog(reported_df, catalog_df, "full")
        .select(
            col("metric").alias("concept"),
            "unit",
            col("label").isNotNull().alias("in_catalog"),
            *count_cols,
        )
        .fillna(0, count_cols)
    )
