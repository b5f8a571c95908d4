"""Model store for training runs, saved models and the version registry.

The store is a single directory containing the Parquet tables ``training_runs``, ``model_versions`` and
``model_terms``, any of which may be missing. Each registry update is written as a full snapshot under
``registry``, so an interrupted write can never leave two production versions or none. The registry may hold several
named models, each with its own versions and aliases; ``model_terms`` applies only to the default model name.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, map_from_arrays, nullif, when

from ebbwatch.ml.models import FittedModel, Model, TermModel
from ebbwatch.operators.predictions import ServedModel
from ebbwatch.operators.runs import nullify_nan_metrics
from ebbwatch.schema import RUN_TYPES, TERM_TYPES, VERSION_TYPES, to_ddl
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.storage import exists
from ebbwatch.sources.tables import (
    append_rows,
    create_small_df,
    table_path,
    write_table,
)

PRODUCTION_ALIAS = "production"
_URI_PREFIX = "runs:/"


def model_uri(run_id: str, run_name: str | None) -> str:
    """Build a run's model URI, using the run name up to its first underscore as the artifact name."""
    return f"{_URI_PREFIX}{run_id}/{(run_name or '').partition('_')[0]}"


class Registration(NamedTuple):
    """A request to register a run as a version of the model ``name``."""

    name: str
    run_id: str
    run_name: str | None
    job_id: str


@dataclass(frozen=True)
class ModelStore:
    """Model store at ``root``, scoped to versions of the model ``name``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str
    name: str = ServedModel.name

    def _table(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        path = table_path(self.root, name)
        if exists(self.spark, path):
            return self.spark.read.schema(to_ddl(column_types)).parquet(path)
        return create_small_df(self.spark, [], column_types)

    @property
    def _registry(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/registry", ["registered_name", "version"]
        )

    def runs(self) -> DataFrame:
        """Return one row per recorded training run."""
        return self._table("training_runs", RUN_TYPES)

    def terms(self) -> DataFrame:
        """Return the logistic regression terms of versions that are stored as terms rather than model artifacts."""
        return self._table("model_terms", TERM_TYPES)

    def all_versions(self) -> DataFrame:
        """Return the full registry, with one row per model name and version."""
        stored_df = (
            self._registry.read()
            if self._registry.exists()
            else self._table("model_versions", VERSION_TYPES)
        )
        conformed_df = create_small_df(self.spark, [], VERSION_TYPES).unionByName(
            stored_df, allowMissingColumns=True
        )
        return conformed_df.fillna({"registered_name": ServedModel.name})

    def versions(self) -> DataFrame:
        """Return one row per version of this model."""
        return self.all_versions().filter(col("registered_name") == self.name)

    def overview(self) -> DataFrame:
        """Return this model's versions with the test ROC AUC of each version's run."""
        auc_df = nullify_nan_metrics(self.runs()).select("run_id", "test_auc")
        joined_df = self.versions().join(auc_df, "run_id", "left")
        return joined_df.select(
            "version", "run_id", "model_uri", "model_alias", "test_auc"
        )

    def copy_to(self, root: str) -> "ModelStore":
        """Copy the runs, terms and registry to a new store for testing changes. Artifacts are not copied."""
        tables = {
            "training_runs": self.runs(),
            "model_terms": self.terms(),
            "model_versions": self.all_versions(),
        }
        for name, df in tables.items():
            write_table(df, table_path(root, name))
        return ModelStore(self.spark, root)

    def artifact_folder(self, run_id: str) -> str:
        """Return the directory containing a run's model and reports."""
        return f"{self.root}/artifacts/{run_id}"

    def model_path(self, uri: str) -> str:
        """Resolve a ``model_uri`` to its storage path."""
        return self.artifact_folder(uri.removeprefix(_URI_PREFIX))

    def runs_of(self, job_id: str) -> dict[str, Row]:
        """Return the runs recorded by a job, keyed by ``model_name``."""
        return {
            run.model_name: run
            for run in self.runs().filter(col("job_id") == job_id).collect()
        }

    def record_runs(self, records: Sequence[Mapping]) -> None:
        """Append run records as a single file so that the write is atomic."""
        append_rows(
            create_small_df(self.spark, records, RUN_TYPES).coalesce(1),
            table_path(self.root, "training_runs"),
        )

    def find_version(
        self, version: int | str | None = PRODUCTION_ALIAS, job_id: str | None = None
    ) -> Row | None:
        """Return the latest registry row matching a version number or alias and ``job_id``; None matches any."""
        versions_df = self.versions()
        if version is not None:
            versions_df = versions_df.filter(
                col("model_alias" if isinstance(version, str) else "version") == version
            )
        if job_id is not None:
            versions_df = versions_df.filter(col("job_id") == job_id)
        return versions_df.orderBy(desc("version")).first()

    def require_version(self, version: int | str) -> Row:
        """Like ``find_version``, but raise ``LookupError`` for an unknown model name, version number or alias."""
        if (row := self.find_version(version)) is None:
            raise LookupError(
                f"The registry in {self.root} has no version {version!r} of {self.name!r}"
            )
        return row

    def _publish(
        self, versions_df: DataFrame, targets: Mapping[str, int], alias: str | None
    ) -> None:
        """Write the registry, reassigning ``alias`` according to ``targets``, a map of model name to version."""
        if alias:
            target = map_from_arrays(lit([*targets]), lit([*targets.values()]))[
                col("registered_name")
            ]
            new_alias = when(col("version") == target, alias).when(
                target.isNull(), col("model_alias")
            )
            versions_df = versions_df.withColumn(
                "model_alias", new_alias.otherwise(nullif("model_alias", lit(alias)))
            )
        self._registry.replace(versions_df.coalesce(1))

    def register_all(
        self, candidates: Sequence[Registration], alias: str | None = None
    ) -> list[int]:
        """Register each run in order as its model's next version, in a single write, and return the versions.

        ``alias`` is reassigned to each model's last new version. Registration is idempotent per model name and
        ``job_id``: a repeated call returns the existing version.
        """
        # Safe to collect: versions are created by users and jobs, so their count is independent of data volume.
        existing_rows = self.all_versions().orderBy("version").collect()
        job_versions = {
            (row.registered_name, row.job_id): row.version for row in existing_rows
        }
        latest_versions = {row.registered_name: row.version for row in existing_rows}
        entries = []
        for name, run_id, run_name, job_id in candidates:
            if (name, job_id) not in job_versions:
                job_versions[name, job_id] = latest_versions[name] = (
                    latest_versions.get(name, 0) + 1
                )
                entry = {
                    "registered_name": name,
                    "version": latest_versions[name],
                    "run_id": run_id,
                    "job_id": job_id,
                }
                entries.append(
                    {
                        **entry,
                        "model_uri": model_uri(run_id, run_name),
                        "created_at": datetime.now(UTC),
                    }
                )
        if entries:
            updated_df = self.all_versions().unionByName(
                create_small_df(self.spark, entries, VERSION_TYPES)
            )
            self._publish(
                updated_df,
                {entry["registered_name"]: entry["version"] for entry in entries},
                alias,
            )
        return [
            job_versions[candidate.name, candidate.job_id] for candidate in candidates
        ]

    def register(
        self, run_id: str, run_name: str | None, job_id: str, alias: str | None = None
    ) -> int:
        """Register a run as this model's next version and point ``alias`` at it. Idempotent per ``job_id``."""
        return self.register_all(
            [Registration(self.name, run_id, run_name, job_id)], alias
        )[0]

    def promote(self, version: int, alias: str = PRODUCTION_ALIAS) -> None:
        """Reassign ``alias`` to a registered version."""
        self._publish(
            self.all_versions(),
            {self.name: self.require_version(version).version},
            alias,
        )

    def load(self, version: int | str = PRODUCTION_ALIAS) -> Model:
        """Load a model by version number or alias; raise ``LookupError`` if it is not found."""
        entry = self.require_version(version)
        if exists(self.spark, self.model_path(entry.model_uri)):
            return FittedModel.load(self.model_path(entry.model_uri))
        # Safe to collect: one row per feature of a single model.
        if self.name == ServedModel.name and (
            terms := self.terms().filter(col("version") == entry.version).collect()
        ):
            return TermModel(terms)
        raise LookupError(
            f"Version {entry.version} has neither saved files nor terms in {self.root}"
        )
