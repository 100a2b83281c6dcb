"""Model registry that stores bias model versions and tracks which one is live."""

from __future__ import annotations

from reelwise.models.bias import BiasModel
from reelwise.sources.folders import TableFolder
from reelwise.sources.segments import AppendTable
from reelwise.sources.tables import create_literal_df
from reelwise.sources.versions import VersionStore

PROMOTION_SCHEMA = "version string"
# Relative paths of the final model in a hold-out evaluation run and in a full analysis run.
FINAL_MODELS = ("model", "evaluate/model")


class ModelRegistry:
    """Model versions and a promotion log whose latest committed entry names the live version.

    Both are append-only, so the live version stays readable if a write is interrupted.
    """

    def __init__(self, folder: TableFolder):
        self._versions = folder / "versions"
        self._promotions = AppendTable(folder / "promotions", PROMOTION_SCHEMA)

    def store(self, version: str, model: BiasModel) -> BiasModel:
        """Save a model as a new version and return it reloaded from storage."""
        if VersionStore(self._versions / version).current():
            raise FileExistsError(f"There is a version {version} already")
        model.save(self._versions / version)
        return self.load(version)

    def load(self, version: str) -> BiasModel:
        return BiasModel.load(self._versions / version)

    def promote(self, version: str) -> None:
        VersionStore(self._versions / version).require_current()
        self._promotions.add(
            create_literal_df(self._versions.spark, [(version,)], PROMOTION_SCHEMA)
        )

    def live_version(self) -> str | None:
        segment_number = self._promotions.last_number()
        return (
            self._promotions.segment(segment_number).first().version
            if segment_number >= 0
            else None
        )


def load_model(folder: TableFolder) -> BiasModel:
    """Load a registry's live version, the last completed run's final model, or a saved model."""
    registry = ModelRegistry(folder)
    if version := registry.live_version():
        return registry.load(version)
    run = VersionStore(folder).current()
    model_folders = (
        run.folder / name for name in FINAL_MODELS if run and run.folder.exists(name)
    )
    return BiasModel.load(next(model_folders, folder))
