"""CSV exports for dashboard tools, verified by reading them back."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.errors import QualityError
from brimwatch.operators.checks import union_results
from brimwatch.session import run_concurrently, run_with_metrics
from brimwatch.sources.folders import OutputFolder
from brimwatch.tables import DASHBOARD_TABLES, Table
from brimwatch.vocabulary import EXPORT_PREFIX, INDEX_COLUMN_PREFIX

EXPORT_MANIFEST = Table(
    "export_manifest",
    """export_name string, source_rows bigint, exported_rows bigint, column_count bigint,
    first_period string, last_period string""",
    file_format="csv",
)
_PERIOD_COLUMNS = ("date", "month", "forecast_date")


def export_of(table: Table) -> Table:
    """Return the definition of a table's CSV export, with the same columns and ordering."""
    return replace(table, name=EXPORT_PREFIX + table.name, file_format="csv")


def export_tables(
    output: OutputFolder, source_tables: Sequence[Table] = DASHBOARD_TABLES
) -> DataFrame:
    """Export stored tables, validate the exports, then publish and return a manifest with one row per export.

    Only declared columns are exported, so index columns added by other tools are dropped.
    Dates are formatted as `YYYY-MM-DD`, and months are represented by their first day.

    The exports must be consistent with each other, so they are published together after all have been read
    back. If any export fails, the previous set remains available to dashboards.
    """
    with output.draft() as staging:

        def export_table(table: Table) -> DataFrame:
            source_df = output.read(table)
            staging.write(export_of(table), source_df)
            return _union_source_and_export(
                export_of(table), source_df, staging.read_as_text(export_of(table))
            )

        comparison_dfs = run_concurrently(
            output.spark, [partial(export_table, table) for table in source_tables]
        )
        manifest = (
            union_results(comparison_dfs)
            .groupBy("export_name")
            .agg(
                F.expr("count_if(side = 'source') AS source_rows"),
                F.expr("count_if(side = 'export') AS exported_rows"),
                F.expr("max(column_count) AS column_count"),
                F.expr("min(period) AS first_period"),
                F.expr("max(period) AS last_period"),
            )
        )
        error_message = F.format_string(
            "%s has %d rows, not %d", "export_name", "exported_rows", "source_rows"
        )
        failures = F.collect_list(
            F.when(F.expr("source_rows != exported_rows"), error_message)
        )
        _, metrics = run_with_metrics(
            manifest, partial(staging.write, EXPORT_MANIFEST), failures=failures
        )
        if metrics["failures"]:
            raise QualityError("export", sorted(metrics["failures"]))
        staging.publish()
    return output.read(EXPORT_MANIFEST)


def _union_source_and_export(
    export: Table, source_df: DataFrame, export_df: DataFrame
) -> DataFrame:
    """Union the source rows, the exported rows and one row for the header, each tagged by `side`."""
    if index_columns := [
        name
        for name in export_df.columns
        if name.lower().startswith(INDEX_COLUMN_PREFIX)
    ]:
        raise QualityError(
            "export",
            [f"{export.name} has the index column {name}" for name in index_columns],
        )
    period_expr = next(
        (name for name in _PERIOD_COLUMNS if name in export_df.columns), "string(NULL)"
    )

    def tag(df: DataFrame, side: str, period_expr: str = "string(NULL)") -> DataFrame:
        return df.selectExpr(
            f"'{export.name}' AS export_name",
            f"'{side}' AS side",
            f"{len(export_df.columns)}L AS column_count",
            f"{period_expr} AS period",
        )

    header_df = source_df.sparkSession.range(1, numPartitions=1)
    return union_results(
        [
            tag(source_df, "source"),
            tag(export_df, "export", period_expr),
            tag(header_df, "header"),
        ]
    )
