"""Jobs that validate legacy monthly CSV reports and normalize them to a common schema."""

from pyspark.sql import DataFrame, SparkSession

from brimwatch.errors import QualityError
from brimwatch.operators import reports
from brimwatch.plans.inputs import Inputs
from brimwatch.session import checkpoint
from brimwatch.sources.folders import OutputFolder, read_input
from brimwatch.tables import REPORT_LINES, Table

NORMALIZED_REPORTS = Table(
    "normalized_reports",
    """report_file string, line_no bigint, month string, cluster_name string, business_unit string,
    usable_capacity_tb double, used_capacity_tb double""",
    order=("month", "cluster_name", "report_file", "line_no"),
    file_format="csv",
)


def normalize_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the data rows of all legacy reports into one typed table, regardless of each file's column order.

    The result is also exported as one CSV table, which is read back to verify the row count.
    """
    normalized_df = checkpoint(
        reports.normalize_reports(read_input(spark, data_dir, REPORT_LINES))
    )
    with OutputFolder(spark, output_dir).draft() as staging:
        staging.write(NORMALIZED_REPORTS, normalized_df)
        expected_count = normalized_df.count()
        exported_count = staging.read(NORMALIZED_REPORTS).count()
        if exported_count != expected_count:
            raise QualityError(
                "export",
                [
                    f"{NORMALIZED_REPORTS.name} has {exported_count} rows, not {expected_count}"
                ],
            )
        staging.publish()
    return normalized_df


def check_report_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing columns, unexpected columns and non-numeric capacities, with one row per legacy report."""
    return reports.check_schemas(read_input(spark, data_dir, REPORT_LINES))


def check_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month values in each legacy report that are missing, invalid or not the first of the month."""
    return reports.check_dates(read_input(spark, data_dir, REPORT_LINES))


def capacity_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy reports and daily readings into a monthly history per cluster, with year-over-year growth.

    Readings take precedence when both sources cover a month. Missing months are not filled in.
    """
    inputs = Inputs(spark, data_dir)
    return reports.compute_yoy_growth(
        reports.normalize_reports(inputs[REPORT_LINES]), inputs.history
    )
