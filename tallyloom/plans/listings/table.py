"""The listing table that the jobs maintain.

The table is stored in the jobs' output folder, which can then serve as a data root for the listing
queries. Until a job has written it, reads fall back to the listings in the job's input data root,
which are never modified.
"""

from pyspark.sql import DataFrame

from tallyloom.plans.listings.cards import COLUMN_WIDTHS
from tallyloom.plans.listings.vocabulary import CATEGORY_FIELDS
from tallyloom.sources.keyed_tables import KeyedTable
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.tables import SCHEMAS, read_table, get_table_schema
from tallyloom.sources.workspace import JobFolder

TABLE_NAME = "job_listings"


def get_listing_table(folder: JobFolder, *audit_columns: str) -> SnapshotTable:
    """Return the snapshot table. ``audit_columns`` are DDL definitions for version provenance."""
    return SnapshotTable(
        folder.spark,
        folder.path(TABLE_NAME),
        ", ".join([SCHEMAS[TABLE_NAME], *audit_columns]),
    )


def get_database_table(name: str) -> KeyedTable:
    """Return the relational listing table, indexed on the columns that the reports filter on."""
    widths = COLUMN_WIDTHS | {"street": 100}
    type_overrides = {column: f"varchar({width})" for column, width in widths.items()}
    type_overrides["job_benefits"] = "text"
    columns = {
        field.name: field.dataType.simpleString()
        for field in get_table_schema(TABLE_NAME)
    } | type_overrides
    indexes = ["salary_lower", "salary_high", *CATEGORY_FIELDS]
    return KeyedTable(name, columns, "listing_id", indexes=indexes)


def read_current_listings(folder: JobFolder, data_dir: str) -> DataFrame:
    """Read the listing snapshot table if it exists, otherwise the listings in the data root."""
    table = get_listing_table(folder)
    return (
        table.read()
        if table.exists()
        else read_table(folder.spark, data_dir, TABLE_NAME)
    )
