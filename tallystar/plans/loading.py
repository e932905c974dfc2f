"""Jobs that parse, validate and load deliveries, and that persist, back up and export the warehouse."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import key_month
from tallystar.functions.numeric import MONEY_TOTAL, money_sum
from tallystar.operators.constraints import (
    count_constraint_violations,
    reconcile_counts,
)
from tallystar.operators.unions import row_counts, union_all
from tallystar.plans.inputs import read_star_schema, read_table
from tallystar.sources.csv_files import export_csv, read_csv
from tallystar.sources.deliveries import parse_records
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.snapshots import publish, resolve_result_location, save_result
from tallystar.sources.specs import TableSpec
from tallystar.warehouse import loading, validation
from tallystar.warehouse.intake import append_contracts
from tallystar.warehouse.layout import CLUSTER_KEYS, read_clustered, write_clustered
from tallystar.warehouse.loading import PUBLISHED, REJECTED, load_csv, reload_warehouse
from tallystar.warehouse.schema import (
    CLIENTS,
    CONTRACTS,
    DATES,
    STAR_TABLES,
    StarSchema,
)
from tallystar.warehouse.storage import Warehouse


def staged_contracts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged contract records into typed rows, flagging malformed records and type errors."""
    return parse_records(read_table(spark, data_dir, "staging_lines"), CONTRACTS)


def staged_clients_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed staged client records into typed rows, using the default country if a file omits it."""
    records = parse_records(read_table(spark, data_dir, "staging_lines"), CLIENTS)
    return records.where("NOT malformed").drop("malformed", "ill_typed")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, type errors, length violations and malformed records in each delivery."""
    return validation.column_faults(read_table(spark, data_dir, "staging_lines"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in each staged table."""
    return validation.duplicate_keys(read_table(spark, data_dir, "staging_lines"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged contracts that reference a nonexistent adviser, client, product or signing date."""
    return validation.orphaned_contracts(read_table(spark, data_dir, "staging_lines"))


def warehouse_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the deliveries in order, each atomically, and return a log of each attempt's outcome."""
    warehouse = _get_or_create_warehouse(spark, output)
    load_log = reload_warehouse(read_table(spark, data_dir, "staging_lines"), warehouse)
    warehouse.register(_get_database_name(warehouse))
    return load_log


def reload_then_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest valid delivery and report its revenue by region, category and year."""
    warehouse = _get_or_create_warehouse(spark, output)
    reload_warehouse(
        read_table(spark, data_dir, "staging_lines"), warehouse, only_newest=True
    )
    snapshot = warehouse.snapshot()
    delivery_id = (
        F.lit(snapshot.notes.get("delivery_id")).cast("bigint").alias("delivery_id")
    )
    return (
        StarSchema(snapshot.table)
        .contracts_with(
            "region", "product_category", "year_num", "contract_value", "commission"
        )
        .groupBy(delivery_id, "region", "product_category", "year_num")
        .agg(
            F.count("*").alias("contracts_signed"),
            money_sum("contract_value").alias("total_value_eur"),
            money_sum("commission").alias("total_commission_eur"),
        )
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advisers, clients, products and contracts that each valid delivery inserts, updates or deletes."""
    return loading.delivery_changes(read_table(spark, data_dir, "staging_lines"))


def export_then_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five tables as CSV, reload the files as a delivery, and count the rows that match the source."""
    location = output or new_scratch_path(spark, "round-trip")
    source = read_star_schema(spark, data_dir)
    export_csv(source.by_name(), f"{location}/csv")
    warehouse = Warehouse(spark, f"{location}/warehouse")
    load_log = load_csv(f"{location}/csv", warehouse).select(
        "table_name", "outcome", "records_read"
    )
    target = warehouse.star()
    match_counts = union_all(
        _count_matching_rows(target.table(spec.name), source.table(spec.name), spec)
        for spec in STAR_TABLES
    )
    return load_log.join(match_counts, "table_name")


def warehouse_drilldown(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, append new contracts, and drill down on the latest contract's keys.

    Returns all contracts that share its signing date, adviser, client or product.
    """
    warehouse = _get_or_create_warehouse(spark, output)
    warehouse.replace(read_star_schema(spark, data_dir).by_name())
    append_contracts(
        read_table(spark, data_dir, "contract_intake"),
        warehouse.star(),
        warehouse.location,
    )
    latest_keys = (
        warehouse.star()
        .contracts.agg(*[F.max_by(key, CONTRACTS.key) for key in CLUSTER_KEYS])
        .first()
    )
    output_columns = [
        "contract_sk",
        "contract_id",
        "contract_value",
        "commission",
        "status",
    ]
    return union_all(
        warehouse.contracts_of(key, value).selectExpr(
            f"'{key}' AS filter_column",
            f"bigint({key}) AS filter_value",
            *output_columns,
        )
        for key, value in zip(CLUSTER_KEYS, latest_keys)
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the typed warehouse tables that violate a column, unique or foreign key constraint."""
    return count_constraint_violations(
        read_star_schema(spark, data_dir).by_name(), STAR_TABLES
    )


def reload_from_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the warehouse with the typed input tables if they satisfy all constraints, and return row counts."""
    warehouse = _get_or_create_warehouse(spark, output)
    warehouse.create()
    is_valid = warehouse_integrity(spark, data_dir).isEmpty()
    if is_valid:
        warehouse.replace(read_star_schema(spark, data_dir).by_name())
    stored_counts = row_counts(warehouse.star().by_name(), "rows_stored")
    return stored_counts.withColumn(
        "outcome", F.lit(PUBLISHED if is_valid else REJECTED)
    )


def create_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five tables, register them as a SQL database, and count each table's rows through the catalog."""
    warehouse = _get_or_create_warehouse(spark, output)
    warehouse.replace(read_star_schema(spark, data_dir).by_name())
    database = warehouse.register(_get_database_name(warehouse))
    return row_counts(
        {spec.name: spark.table(f"{database}.{spec.name}") for spec in STAR_TABLES}
    )


def reconciled_backup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the five tables to a backup location and reconcile the backup's row counts against the source."""
    source = read_star_schema(spark, data_dir).by_name()
    backup = publish(source, resolve_result_location(spark, "backup", output))
    return reconcile_counts(source, StarSchema(backup.table).by_name())


def warehouse_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five tables as CSV, then read the files back and compute control totals."""
    csv_paths = export_csv(
        read_star_schema(spark, data_dir).by_name(),
        resolve_result_location(spark, "csv_export", output),
    )
    return union_all(
        _compute_control_totals(read_csv(spark, csv_paths[spec.name], spec.ddl), spec)
        for spec in STAR_TABLES
    )


def contracts_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export only the contracts table as CSV and return the rows read back from the files."""
    tables = {CONTRACTS.name: read_star_schema(spark, data_dir).contracts}
    csv_paths = export_csv(
        tables, resolve_result_location(spark, "contracts_csv", output)
    )
    return read_csv(spark, csv_paths[CONTRACTS.name], CONTRACTS.ddl)


def date_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the date dimension to ``dim_date`` and return each date with its count of signed contracts."""
    star = read_star_schema(spark, data_dir)
    daily_counts = star.contracts.groupBy(
        F.col("signing_date_sk").alias("date_sk")
    ).count()
    dates = save_result(DATES.name, star.dates, output).join(
        daily_counts, "date_sk", "left"
    )
    return dates.select(*DATES.names, F.zeroifnull("count").alias("contracts_signed"))


def cluster_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the contracts clustered for data skipping on date and key filters, and summarise the output by month."""
    clustered = write_clustered(
        read_star_schema(spark, data_dir).contracts,
        resolve_result_location(spark, "clustered", output),
    )
    return (
        read_clustered(clustered)
        .groupBy(key_month("signing_date_sk").alias("signing_month"))
        .agg(
            F.count("*").alias("contracts"),
            F.count_distinct("adviser_sk").alias("advisers"),
            F.count("premium_monthly").alias("with_premium"),
            money_sum("contract_value").alias("total_value"),
            F.min("signing_date_sk").alias("first_date_sk"),
            F.max("signing_date_sk").alias("last_date_sk"),
        )
    )


def _get_or_create_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Return the warehouse at `location`, or an empty one at a new scratch path if no location is given."""
    return Warehouse(spark, location or new_scratch_path(spark, "warehouse"))


def _get_database_name(warehouse: Warehouse) -> str:
    return f"warehouse_{zlib.crc32(warehouse.location.encode()):08x}"


def _count_matching_rows(
    target: DataFrame, source: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count the rows in `target` and how many are identical to the `source` row with the same key."""
    source_rows = source.select(spec.key, F.struct(spec.names).alias("sent"))
    return target.join(source_rows, spec.key, "left").selectExpr(
        f"'{spec.name}' AS table_name",
        "count(*) AS rows_stored",
        f"count_if(struct({', '.join(spec.names)}) <=> sent) AS rows_identical",
        _total_value_sql(spec),
    )


def _total_value_sql(spec: TableSpec) -> str:
    return f"CAST({'sum(contract_value)' if spec is CONTRACTS else 'NULL'} AS {MONEY_TOTAL}) AS total_value"


def _compute_control_totals(df: DataFrame, spec: TableSpec) -> DataFrame:
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in spec.names)
    char_count_sql = " + ".join(
        f"zeroifnull(length({c.name}))" for c in spec.columns if c.type == "string"
    )
    return df.selectExpr(
        f"'{spec.name}' AS table_name",
        "count(*) AS row_count",
        f"zeroifnull(sum({null_count_sql})) AS null_fields",
        f"zeroifnull(sum({char_count_sql})) AS text_chars",
        _total_value_sql(spec),
    )
