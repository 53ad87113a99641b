"""Quality report storage: one JSON document and its Markdown rendering per ingestion date."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    every,
    inline,
    lit,
    parse_json,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from tallyhouse.quality.checks import PASS, CHECK_RESULTS_SCHEMA, status
from tallyhouse.schema import LONG, TEXT, make_schema
from tallyhouse.session import resolve_utc_time
from tallyhouse.sources.files import HadoopFolder, create_empty_df
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.snapshots import SnapshotReader, VersionedFolders, new_version

REPORT_SCHEMA = make_schema(
    ingestion_date=TEXT,
    dataset_name=TEXT,
    generated_at_utc=TEXT,
    summary=make_schema(
        total_checks=LONG, passed_checks=LONG, failed_checks=LONG, status=TEXT
    ),
    checks=ArrayType(CHECK_RESULTS_SCHEMA),
)


class QualityReportStore(VersionedFolders, SnapshotReader):
    """A lake's quality reports, each with a dataset name, timestamp, summary and check results."""

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, lake.folder("reports/data_quality"))
        self.dataset_name = lake.origin.dataset_name

    def write(
        self, date: str, results_df: DataFrame, clock: datetime | None = None
    ) -> None:
        """Write a report from the check results, replacing any existing report for ``date``."""
        passed = col("status") == PASS
        checks = sort_array(collect_list(struct(*CHECK_RESULTS_SCHEMA.names)))
        report_df = results_df.agg(
            lit(date).alias("ingestion_date"),
            lit(self.dataset_name).alias("dataset_name"),
            lit(resolve_utc_time(clock).isoformat()).alias("generated_at_utc"),
            struct(
                count("*").alias("total_checks"),
                count_if(passed).alias("passed_checks"),
                count_if(~passed).alias("failed_checks"),
                status(every(passed)).alias("status"),
            ).alias("summary"),
            # Parse metrics to VARIANT so they serialize as a JSON object rather than a string.
            transform(
                checks,
                lambda check: check.withField("metrics", parse_json(check["metrics"])),
            ).alias("checks"),
        )
        with new_version([self], date) as (path,):
            report_df.write.json(path, ignoreNullFields=False)
            markdown = _render_markdown(self._read_folders([path]).first())
            HadoopFolder(self.spark, path).put("report.md", markdown)

    def read(self, *dates: str) -> DataFrame:
        """Read the reports for the given dates, one row per report."""
        paths = self.complete_paths(*dates)
        return (
            self._read_folders(paths)
            if paths
            else create_empty_df(self.spark, REPORT_SCHEMA)
        )

    def results(self, date: str) -> DataFrame:
        """Return the check results for ``date``, one row per check."""
        return self.read(date).select(inline("checks"))

    def summaries(self) -> DataFrame:
        """Return one flattened summary row per report, with the failed check names in order."""
        failed_names = F.filter("checks", lambda check: check["status"] != PASS)[
            "check_name"
        ]
        return self.read_all().select(
            "ingestion_date",
            "dataset_name",
            "generated_at_utc",
            "summary.*",
            array_join(failed_names, ",").alias("failed_names"),
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).json(
            paths, pathGlobFilter="*.json"
        )


def _render_markdown(report: Row) -> str:
    summary = report.summary
    paragraphs = [
        f"# {summary.status}: {report.dataset_name}, release of {report.ingestion_date}",
        f"{summary.passed_checks} of {summary.total_checks} checks passed"
        f" at {report.generated_at_utc}.",
        *(
            f"{check.position}. **{check.status}** `{check.check_name}` ({check.severity})."
            f" {check.message} `{check.metrics}`"
            for check in report.checks
        ),
    ]
    return "\n\n".join(paragraphs) + "\n"
