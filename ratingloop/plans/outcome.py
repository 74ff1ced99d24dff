"""The common return type for all jobs."""

import json
import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from ratingloop.errors import JobError
from ratingloop.sources.outputs import Output
from ratingloop.sources.parquet import WriteResult

logger = logging.getLogger("ratingloop")

# Maximum number of batches listed in a report. The job's result and output tables still include every batch.
MAX_REPORTED_BATCHES = 100


@dataclass(frozen=True)
class Outcome:
    """A job's result DataFrame and summary report, with an optional failure message and output folder."""

    result: DataFrame
    report: dict[str, Any]
    failure: str | None = None
    folder: str | None = None

    def published(self, output: Output, result: WriteResult | None = None) -> "Outcome":
        """Replace the previous output with the staged files, unless the job failed.

        If ``result`` is given, it is re-read from its published location.
        """
        if self.failure:
            return replace(self, folder=output.draft())
        output.publish(self.report)
        return replace(
            self,
            result=output.published(result).rows if result else self.result,
            folder=output.folder,
        )

    def raise_on_failure(self) -> "Outcome":
        if self.failure:
            raise JobError(self.failure)
        return self


def finish_job(
    job: str, result: DataFrame, failure: str | None = None, **report: Any
) -> Outcome:
    """Log a job's report and return it with the result."""
    logger.info("%s: %s", job, json.dumps(report, default=str))
    if failure:
        logger.error("%s: %s", job, failure)
    return Outcome(result, report, failure)
