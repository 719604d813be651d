"""Resumable workflow that runs the upload, export and check stages."""

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from crawlsieve.errors import EmptyListError, JobError
from crawlsieve.jobs.export import (
    DEFAULT_OPTIONS,
    ExportOptions,
    ExportLocations,
    export_crawl,
)
from crawlsieve.jobs.report import report_folder
from crawlsieve.jobs.upload import read_list_source, upload_list
from crawlsieve.operators.domains import get_listed_domains
from crawlsieve.sources import storage
from crawlsieve.sources.run_log import RunLog, last_run

STAGES = ("upload", "export", "check")


@dataclass(frozen=True)
class ExportWorkflow:
    """The monthly export workflow for one crawl.

    A stage is complete only once its result is checkpointed in ``<results>/_workflow/<crawl>``.
    Partial output from an interrupted stage is never reused and is moved aside on retry.
    """

    spark: SparkSession
    source: str
    locations: ExportLocations
    crawl: str
    options: ExportOptions = DEFAULT_OPTIONS

    def run(self, until: str = STAGES[-1]) -> dict:
        """Run the pending stages up to and including ``until``, and return that stage's result.

        Once the list is uploaded, reruns with a different list source or filter are rejected.
        """
        downstream_stages = STAGES[1 : STAGES.index(until) + 1]
        result = storage.run_once(self.spark, self._note("upload"), self._upload)
        settings = {"source": self.source} | asdict(self.options.wanted)
        execution_id = storage.pin_settings(self.spark, self._folder, settings)
        for stage, action in zip(downstream_stages, (self._export, self._check)):
            result = storage.run_once(
                self.spark, self._note(stage), partial(action, execution_id)
            )
        return result

    @property
    def _folder(self) -> str:
        return storage.join(self.locations.results, "_workflow", self.crawl)

    def _note(self, stage: str) -> str:
        return storage.join(self._folder, f"{stage}.json")

    def _upload(self) -> dict:
        upload = upload_list(self.spark, self.source, self.locations.domains, trim=True)
        if not upload.written:
            raise EmptyListError(f"no usable domain in {self.source}")
        domain_count = (
            get_listed_domains(read_list_source(self.spark, self.source))
            .keys.distinct()
            .count()
        )
        return asdict(upload) | {"listed_domains": domain_count}

    def _export(self, execution_id: str) -> dict:
        options = replace(self.options, execution_id=execution_id)
        return asdict(export_crawl(self.spark, self.locations, self.crawl, options))

    def _check(self, execution_id: str) -> dict:
        run_log_df = RunLog(self.spark, self.locations.results).read()
        runs = run_log_df.filter(col("execution_id") == execution_id)
        run = last_run(runs)
        if run is None:
            raise JobError(
                f"the record of the export is gone from {self.locations.results}"
            )
        report = report_folder(self.spark, run.output_location, data_only=True).first()
        if run.records != report.records:
            raise JobError(
                f"{run.output_location} holds {report.records} lines, but {run.records} were written"
            )
        return {
            "crawl_id": run.crawl_id,
            "export_type": run.export_type,
            "listed_domains": storage.read_metadata(self.spark, self._note("upload"))[
                "listed_domains"
            ],
            "left_out": run.left_out,
            "records": report.records,
            "recorded_runs": runs.count(),
            "total_files": report.total_files,
            "total_bytes": report.total_bytes,
        }
