"""Versioned storage for the models used in scoring.

``lrModel`` is the live model, ``lrModel_<yyyyMMdd>`` is the model replaced on that date, and
``withdrawn_<yyyyMMdd>`` is a model that was rolled back. Models are copied, never moved or deleted,
and each name is updated atomically, so the live model can always be loaded.

Each model directory contains ``model.json`` with its inputs, bounds and any weights. A forest's
trees are stored alongside it in ``trees``. A retrained regression is also exported to ``spark_ml``
as a standard Spark ML pipeline for external consumers.
"""

import json
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from revisit.models.forest import FOREST, Forest, Model
from revisit.models.linear import LinearModel, ModelError, bounds_from_record
from revisit.sources.files import HadoopPath
from revisit.sources.versions import VersionedFolder

LIVE_MODEL_NAME = "lrModel"
_WITHDRAWN = "withdrawn"
_MODEL_FILE = "model.json"
_TREES_DIR = "trees"
_EXPORT_DIR = "spark_ml"


class ModelStore:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = HadoopPath(spark, path)

    def live(self) -> Model:
        """Load the live model. Raises ``ModelError`` if it is missing or incomplete."""
        model = self._load(LIVE_MODEL_NAME)
        if model is None:
            raise ModelError(f"no live model in {self._root.uri}")
        return model

    def models(self) -> dict[str, Model]:
        """Return all stored models, keyed by name."""
        return {
            name: model for name in self._root.names() if (model := self._load(name))
        }

    def history(self) -> list[Model]:
        """Return the live model and its predecessors, oldest first, excluding withdrawn models."""
        models = [self.live()]
        while predecessor := self._load(_archive_name(models[-1].retrain_date)):
            models.append(predecessor)
        return models[::-1]

    def export_path(self, name: str = LIVE_MODEL_NAME) -> str:
        """Return the path for ``PipelineModel.load``. Raises ``ModelError`` if no export exists."""
        version = self._current(name)
        if version is None or not (version / _EXPORT_DIR).exists():
            raise ModelError(f"{name} has no export in {self._root.uri}")
        return (version / _EXPORT_DIR).uri

    def publish(self, model: Model, export: PipelineModel | None = None) -> None:
        """Archive the live model, then atomically publish ``model`` together with its ``export``.

        Publishing again for the same date replaces the live model and leaves the archive
        unchanged, so rerunning a retrain never loses its predecessor.
        """
        live = self._load(LIVE_MODEL_NAME)
        if live is not None:
            if model.retrain_date < live.retrain_date:
                raise ModelError(
                    f"{model.retrain_date} is older than the live {live.retrain_date}"
                )
            if model.retrain_date > live.retrain_date:
                self._copy(LIVE_MODEL_NAME, _archive_name(model.retrain_date))
            if model == live and (
                export is None
                or (self._current(LIVE_MODEL_NAME) / _EXPORT_DIR).exists()
            ):
                return
        with VersionedFolder(self._root / LIVE_MODEL_NAME).new() as version:
            model_json = json.dumps(model.to_record(), default=date.isoformat, indent=1)
            (version / _MODEL_FILE).write_text(model_json)
            if isinstance(model, Forest):
                model.trees.save((version / _TREES_DIR).uri)
            if export is not None:
                export.save((version / _EXPORT_DIR).uri)

    def withdraw(self, retrain_date: date) -> Model | None:
        """Roll back that date's model and return the restored predecessor, or None if it has none.

        Identifying the model by its date makes the rollback idempotent.
        """
        live = self.live()
        withdrawn_name = f"{_WITHDRAWN}_{retrain_date:%Y%m%d}"
        if live.retrain_date != retrain_date and self._load(withdrawn_name) is None:
            raise ModelError(
                f"the live model is of {live.retrain_date}, not {retrain_date}"
            )
        predecessor = self._load(_archive_name(retrain_date))
        if predecessor is not None and live.retrain_date == retrain_date:
            self._copy(LIVE_MODEL_NAME, withdrawn_name)
            self._copy(_archive_name(retrain_date), LIVE_MODEL_NAME)
        return predecessor

    def _current(self, name: str) -> HadoopPath | None:
        return VersionedFolder(self._root / name).current()

    def _load(self, name: str) -> Model | None:
        version = self._current(name)
        if version is None:
            return None
        model_file = version / _MODEL_FILE
        if not model_file.exists():
            raise ModelError(f"{model_file.uri} is missing")
        try:
            record = json.loads(model_file.read_text())
            record["retrain_date"] = date.fromisoformat(record["retrain_date"])
            if record.get("kind") != FOREST:
                return LinearModel.from_record(record)
            if not (version / _TREES_DIR).exists():
                raise ModelError("its trees are missing")
            load_trees = partial(
                RandomForestClassificationModel.load, (version / _TREES_DIR).uri
            )
            return Forest(
                record["retrain_date"],
                bounds_from_record(record),
                record["uid"],
                load_trees,
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ModelError(
                f"{model_file.uri} is not a whole model: {error}"
            ) from error

    def _copy(self, source_name: str, target_name: str) -> None:
        if self._load(target_name) != self._load(source_name):
            source = self._current(source_name)
            with VersionedFolder(self._root / target_name).new() as version:
                for entry in source.data_names():
                    version.copy_in(source / entry)


def _archive_name(replaced_on: date) -> str:
    return f"{LIVE_MODEL_NAME}_{replaced_on:%Y%m%d}"
