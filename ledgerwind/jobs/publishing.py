"""Register the five models in the session's catalog so that other sessions can query them with plain SQL.

Each mart is an external table over its current data directory, and each staging model is a view over the raw
table's current directories. Repointing either is a single catalog operation, so readers see the old data or the new.
As with any Parquet table, a session that has already read a mart sees the change after ``REFRESH TABLE``.
"""

from __future__ import annotations

from functools import partial

from ledgerwind.operators.models import STAGED_FINANCIALS_VIEW, STAGED_WEATHER_VIEW
from ledgerwind.sources import files
from ledgerwind.sources.tables import PARTITION_COLUMN, Table
from ledgerwind.sources.warehouse import MARTS, STAGING, Warehouse


def publish_models(warehouse: Warehouse) -> None:
    """Create persistent catalog entries for the models and update them on every later write through this ``warehouse``.

    The catalog can only reference whole directories, so a partial overwrite rewrites a published table in full.
    """
    for layer in (STAGING, MARTS):
        location = _quote_sql_string(
            files.qualify_path(warehouse.spark, f"{warehouse.root}/catalog/{layer}")
        )
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {location}"
        )
    publishers = {
        warehouse.raw_financials: partial(
            _create_or_update_view,
            f"{STAGING}.stg_company_financials",
            STAGED_FINANCIALS_VIEW,
        ),
        warehouse.raw_weather: partial(
            _create_or_update_view, f"{STAGING}.stg_weather_hourly", STAGED_WEATHER_VIEW
        ),
        warehouse.annual_facts: partial(
            _set_table_location, f"{MARTS}.fct_company_financials"
        ),
        warehouse.companies: partial(_set_table_location, f"{MARTS}.dim_company"),
        warehouse.hourly_weather: partial(
            _set_table_location, f"{MARTS}.fct_weather_hourly"
        ),
    }

    def publish(table: Table) -> None:
        data_dirs = table.current_folders()
        is_mart = publishers[table].func is _set_table_location
        if data_dirs is None or is_mart and len(data_dirs) > 1:
            table.compact()
        else:
            publishers[table](
                table,
                [files.qualify_path(table.spark, data_dir) for data_dir in data_dirs],
            )

    for table in publishers:
        table.published, table.on_change = True, partial(publish, table)
        table.on_change()


def _set_table_location(name: str, table: Table, data_dirs: list[str]) -> None:
    spark = table.spark
    location = (
        data_dirs[0]
        if data_dirs
        else files.qualify_path(spark, f"{table.path}/no-rows")
    )
    files.make_dirs(spark, location)
    table_ddl = (
        f"({table.schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup 'true')"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {table_ddl} LOCATION {_quote_sql_string(location)}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")


def _create_or_update_view(
    name: str, view_sql: str, raw: Table, data_dirs: list[str]
) -> None:
    base_dir = data_dirs[0].rpartition("/")[0] if data_dirs else raw.path
    dir_names = [d.rpartition("/")[2] for d in data_dirs]
    glob_pattern = f"{{{','.join(dir_names)}}}/{PARTITION_COLUMN}=*"
    if data_dirs and files.find(raw.spark, base_dir, glob_pattern):
        source = "parquet.`{}`".format(
            f"{files.escape_glob(base_dir)}/{glob_pattern}".replace("`", "``")
        )
    else:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in raw.schema
        )
        source = f"(SELECT {null_columns} LIMIT 0)"
    ddl_command = "ALTER" if raw.spark.catalog.tableExists(name) else "CREATE"
    raw.spark.sql(
        f"{ddl_command} VIEW {name} AS WITH raw AS (SELECT * FROM {source}) {view_sql}"
    )


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
