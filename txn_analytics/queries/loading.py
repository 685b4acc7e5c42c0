"""Queries that ingest CSV deliveries and overwrite, upsert and export the raw table."""

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.plans.loading import (
    ingest_deliveries,
    load_checked,
    load_transactions,
    merge_updates,
)
from txn_analytics.queries.common import (
    FINITE_OR_NULL_TEMPLATE,
    MEASURE_LIST,
    NORMALIZED_SQL,
    VALUE_LIST,
    format_each,
    read_normalized_rows,
    raw_rows,
)
from txn_analytics.runtime import scratch_scope
from txn_analytics.schemas import NUMERIC_COLUMNS, RAW_TRANSACTIONS, TRANSACTIONS
from txn_analytics.sources.deliveries import Deliveries, malformed
from txn_analytics.sources.inputs import read_input
from txn_analytics.sources.warehouse import Warehouse

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_CSV_FIELDS_TEMPLATE = f"""
if(regexp_full_match({{0}}, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*'),
   [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
    for cell in regexp_extract_all({{0}} || ',', '({_CSV_FIELD_PATTERN}),', 1)],
   null)
"""
_PARSED_DELIVERIES_SQL = f"""
with headers as (select *, {_CSV_FIELDS_TEMPLATE.format("header_line")} as names from delivery_files),
header_columns as (
    select file_id, if(lower(name) = 'time', 'time_seconds', lower(name)) as column_name, min(place) as place
    from (select file_id, unnest(names) as name, generate_subscripts(names, 1) as place from headers)
    where regexp_full_match(name, '[Tt]ime|time_seconds|[Aa]mount|[Cc]lass|V([1-9]|1[0-9]|2[0-8])')
    group by all
),
chosen as (
    select * from headers join (
        select file_id, bool_or(column_name = 'time_seconds') as has_time
        from header_columns group by file_id having count_if(column_name != 'time_seconds') = 30
    ) using (file_id)
    where source_name in ('local', 'download', 'mirror')
    qualify 1 = row_number() over (
        partition by delivery_id order by list_position(['local', 'download', 'mirror'], source_name), file_id
    )
),
accepted as (
    select line_id, file_id, delivery_id, source_name, has_time, {_CSV_FIELDS_TEMPLATE.format("line_text")} as cells
    from delivery_lines join chosen using (file_id)
    where trim(line_text, ' ') != '' and len(cells) <= len(names)
),
cell_values as (
    select line_id, file_id, column_name, coalesce(trim(cells[place], ' '), '') as text,
           if(regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              and isfinite(try_cast(text as double)), try_cast(text as double), null) as x
    from accepted join header_columns using (file_id)
),
typed as (
    select * replace (coalesce(try_cast(trunc(class) as int), 0) as class)
    from accepted join (
        select line_id, {format_each("max(x) filter (column_name = '{0}') as {0}", ["class", *NUMERIC_COLUMNS])}
        from cell_values group by line_id
    ) using (line_id)
)
"""

TYPED_LINES_SQL = f"{_PARSED_DELIVERIES_SQL} select line_id, file_id, source_name, {VALUE_LIST} from typed"


def source_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one file per delivery by source priority, among files whose header has all required columns."""
    return Deliveries.from_tables(spark, data_dir).resolution()


SOURCE_RESOLUTION_SQL = f"""{_PARSED_DELIVERIES_SQL}
select delivery_id, file_id, source_name, has_time,
       (select count(*) from delivery_lines line where line.file_id = chosen.file_id) as line_count
from (select distinct delivery_id from delivery_files) left join chosen using (delivery_id)
"""


@scratch_scope()
def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each selected file using its own header, load a typed raw table with row IDs, and read it back."""
    warehouse = Warehouse.scratch(spark)
    ingest_deliveries(warehouse, Deliveries.from_tables(spark, data_dir))
    return (
        warehouse.table("raw_transactions")
        .read()
        .selectExpr(*TRANSACTIONS.names, "source_name")
    )


INGESTED_ROWS_SQL = f"""{_PARSED_DELIVERIES_SQL}
select row_number() over (order by delivery_id, line_id) - 1 as source_row_id,
       if(has_time, time_seconds, row_number() over (partition by file_id order by line_id) - 1) as time_seconds,
       amount, class, {MEASURE_LIST}, source_name
from typed
"""


def csv_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty, invalid and numeric cells per selected file and column."""
    return Deliveries.from_tables(spark, data_dir).cell_audit()


CELL_AUDIT_SQL = f"""{_PARSED_DELIVERIES_SQL}
select file_id, column_name, count(line_id) as row_count, count(*) filter (text = '') as empty_cells,
       count(*) filter (text != '' and x is null) as invalid_cells, count(x) as number_cells
from chosen join header_columns using (file_id) left join cell_values using (file_id, column_name)
group by all
"""


def refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that are ineligible for ingestion, with the rejection reason so senders can fix them."""
    return Deliveries.from_tables(spark, data_dir).refused_files()


REFUSED_FILES_SQL = f"""{_PARSED_DELIVERIES_SQL}
select file_id, delivery_id, source_name, file_name,
       case when source_name not in ('local', 'download', 'mirror') then 'unknown_source'
            when header_line is null then 'no_header'
            when names is null then 'broken_quoting'
            when required is distinct from 30 then 'missing_column' end as reason
from headers left join (
    select file_id, count_if(column_name != 'time_seconds') as required from header_columns group by file_id
) using (file_id)
where reason is not null
"""


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of the selected files, with the reason each was quarantined."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    return malformed(deliveries.catalogue.split(deliveries.lines))


QUARANTINED_LINES_SQL = f"""{_PARSED_DELIVERIES_SQL}
select file_id, line_id, line_text,
       if({_CSV_FIELDS_TEMPLATE.format("line_text")} is null, 'broken_quoting', 'too_many_cells') as reason
from delivery_lines semi join chosen using (file_id) anti join accepted using (line_id)
where trim(line_text, ' ') != ''
"""


def read_stored_raw_rows(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table("raw_transactions").read().selectExpr(*RAW_TRANSACTIONS.names)
    )


def raw_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, overwrite it with the updates, and read it back. Both loads enforce its constraints."""
    warehouse = Warehouse.scratch(spark)
    load_checked(warehouse, raw_rows(spark, data_dir))
    load_checked(
        warehouse,
        read_input(spark, data_dir, "transaction_updates").distinct().drop("update_id"),
    )
    return read_stored_raw_rows(warehouse)


CHECKED_UPDATES_SQL = f"""
select * exclude (update_id)
from (select distinct on (update_id) * replace ({format_each(FINITE_OR_NULL_TEMPLATE, NUMERIC_COLUMNS)}) from transaction_updates)
where source_row_id is not null and time_seconds is not null and amount is not null and class is not null
qualify count(*) over (partition by source_row_id) = 1
"""


def raw_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into a stored copy of the raw table, keeping the latest version of each row."""
    warehouse = Warehouse.scratch(spark)
    load_transactions(warehouse, raw_rows(spark, data_dir))
    merge_updates(warehouse, read_input(spark, data_dir, "transaction_updates"))
    return read_stored_raw_rows(warehouse)


LATEST_VERSIONS_SQL = f"""
select * exclude (update_id) replace ({format_each(FINITE_OR_NULL_TEMPLATE, NUMERIC_COLUMNS)})
from (from raw_transactions union all by name from transaction_updates)
where source_row_id is not null
qualify row_number() over (partition by source_row_id order by ingested_at desc, update_id desc nulls last) = 1
"""


def csv_snapshot_round_trip(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the raw transactions to CSV, with nulls as empty cells, and read the export back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.snapshot(
        "raw_transactions", read_normalized_rows(spark, data_dir)
    ).read()


SNAPSHOT_ROWS_SQL = f"select source_row_id, {VALUE_LIST} from ({NORMALIZED_SQL})"
