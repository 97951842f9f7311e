"""Registries that track saved detector versions and which one is deployed."""

from typing import NamedTuple

from shoptrail.models.centroids import ClusterModel
from shoptrail.models.classifiers import Classifier
from shoptrail.sources.warehouse import Warehouse

Detector = ClusterModel | Classifier

# Detectors published by training jobs.
CLUSTERS = "cluster"
TREE = "tree"
# Detectors that scoring jobs load from `deployed_centroids` and fit on `labeled_purchases`.
DEPLOYED_CLUSTERS = "deployed_cluster"
LABELED_TREE = "labeled_tree"

_DETECTOR_TYPES = {cls.__name__: cls for cls in (ClusterModel, Classifier)}


class ModelRegistry:
    """Versioned storage for one named detector.

    Versions are immutable. Publishing appends to a release log whose latest entry identifies the
    deployed version. To roll back, republish an earlier version.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self._versions = warehouse.models / name / "versions"
        self._releases = warehouse.models / name / "releases"
        self._loaded: dict[int, Detector] = {}

    def versions(self) -> list[int]:
        """List the saved versions, oldest first."""
        return [int(name) for name in self._versions.names()]

    def save(self, detector: Detector, **metadata: object) -> int:
        """Save a detector with optional training metadata and return the new version number."""
        version = max(self.versions(), default=0) + 1
        with self._versions.publishing(f"{version:08d}") as folder:
            detector.save(folder)
            folder.write_json(
                "notes.json", {**metadata, "kind": type(detector).__name__}
            )
        return version

    def notes(self, version: int) -> dict:
        """Return the metadata saved with a version."""
        return (self._versions / f"{version:08d}").read_json("notes.json")

    def load(self, version: int) -> Detector:
        """Load a version, caching the last one loaded since streams request it every batch."""
        if version not in self._loaded:
            detector_cls = _DETECTOR_TYPES[self.notes(version)["kind"]]
            self._loaded = {
                version: detector_cls.load(self._versions / f"{version:08d}")
            }
        return self._loaded[version]

    def publish(self, version: int) -> None:
        """Mark a saved version as deployed, replacing any previous deployment."""
        if version not in self.versions():
            raise ValueError(f"the detector {self.name} has no version {version}")
        (
            self._releases / f"{len(self._releases.names()) + 1:08d}.version-{version}"
        ).create()

    def deploy(self, detector: Detector, **metadata: object) -> Detector:
        """Save and publish a detector, then return it reloaded from storage."""
        self.publish(self.save(detector, **metadata))
        return self.current()

    def current_version(self) -> int | None:
        """Return the deployed version, if any."""
        releases = self._releases.names()
        return int(releases[-1].rpartition("-")[2]) if releases else None

    def current(self) -> Detector | None:
        """Return the deployed detector, if any."""
        version = self.current_version()
        return None if version is None else self.load(version)


class Release(NamedTuple):
    """The detector selected by a training run ('tree' or 'clusters') and the run's metadata.

    `accuracy` is the tree's holdout accuracy, regardless of which detector was selected.
    `events_version` is the version of the event table used for training.
    """

    served_by: str
    model_version: int
    training_rows: int
    accuracy: float | None
    events_version: int


class Service:
    """Release log that tracks which of the two trained detectors serves predictions.

    The latest release is the active one. To roll back, republish an earlier release.
    """

    def __init__(self, warehouse: Warehouse):
        self.registries = {
            "clusters": ModelRegistry(warehouse, CLUSTERS),
            "tree": ModelRegistry(warehouse, TREE),
        }
        self._releases = warehouse.models / "service" / "releases"

    def publish(self, release: Release) -> None:
        """Deploy a saved version of either detector."""
        if release.model_version not in self.registries[release.served_by].versions():
            raise ValueError(
                f"{release.served_by} has no version {release.model_version}"
            )
        with self._releases.publishing(
            f"{len(self._releases.names()) + 1:08d}"
        ) as folder:
            folder.write_json("release.json", release._asdict())

    def current(self) -> Release | None:
        """Return the active release, if any."""
        names = self._releases.names()
        return (
            Release(**(self._releases / names[-1]).read_json("release.json"))
            if names
            else None
        )

    def load(self, release: Release) -> Detector:
        """Load the saved detector for a release."""
        return self.registries[release.served_by].load(release.model_version)
