"""Persistence and publishing of trained models and their results."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from millrace.sources.published import ReleaseStore, resolve_job_folder

_log = logging.getLogger(__name__)


class ModelRun:
    """Stages the artifacts of a training run. They are not visible to readers until `publish` is called."""

    def __init__(self, spark: SparkSession, output: str | None, job: str) -> None:
        self._job = job
        self._publication = ReleaseStore(spark, resolve_job_folder(spark, output, job))
        self._earlier, self._draft = (
            self._publication.current(),
            self._publication.draft(),
        )
        self._parts: dict[str, str] = {}

    def keep_model(self, model: PipelineModel) -> PipelineModel:
        """Save the model and return a reloaded copy, so that scoring uses exactly what was persisted."""
        path = self._add_part("model")
        model.save(path)
        return PipelineModel.load(path)

    def keep_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and return it read back from storage."""
        path = self._add_part(name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def publish(self, **metrics: Any) -> None:
        """Publish the run as the current release and record its metrics in the release metadata and the log."""
        self._publication.release(self._earlier, self._parts, **metrics)
        _log.info(
            "%s: %s",
            self._job,
            ", ".join(f"{name} {value}" for name, value in metrics.items()),
        )

    def _add_part(self, name: str) -> str:
        self._parts[name] = f"{self._draft}/{name}"
        return self._parts[name]


def load_published_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest published model from a job's folder."""
    return PipelineModel.load(ReleaseStore(spark, folder).locations()["model"])


def build_constant_model(output_col: str, value_sql: str) -> PipelineModel:
    """Build a fallback model that predicts a constant, for use when there is no training data."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {value_sql} AS {output_col} FROM __THIS__"
            )
        ]
    )
