"""Export the daily mart in its published sort order."""

from pyspark.sql import DataFrame

from quotemill.marts.daily import sort_for_publishing
from quotemill.sources.tables import write_new_table


def export_ranked(daily: DataFrame, path: str) -> DataFrame:
    """Write globally sorted files in the published order and return the rows with their ``position``.

    The sort is a range shuffle. A row's position is its index within its file plus the row count of all
    preceding files, so only one count per file passes through a single task. ``path`` must be new or empty.
    """
    write_new_table(sort_for_publishing(daily), path)
    exported = daily.sparkSession.read.schema(daily.schema).parquet(path)
    rows = exported.selectExpr(
        "*", "_metadata.file_name as _file", "_metadata.row_index as _index"
    )
    file_order_sql = r"int(regexp_extract(_file, r'^part-(\d+)')), int(regexp_extract(_file, r'c(\d+)\.'))"
    file_offsets = (
        rows.groupBy("_file")
        .count()
        .selectExpr(
            "_file", f"sum(count) over (order by {file_order_sql}) - count as _start"
        )
    )
    return rows.join(file_offsets, "_file").selectExpr(
        "_start + _index + 1 as position", *daily.columns
    )
