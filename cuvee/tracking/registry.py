"""The model registry: numbered versions of named models, their tags and their aliases.

It is backed by three tables: `registered_models`, `model_versions` and `model_trees`. The first two
grow with the number of releases, not with data volume.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    map_concat,
    map_filter,
    size,
    when,
    xxhash64,
)

from cuvee.models.python_model import PYTHON, Classifier, PythonModel, save_classifier
from cuvee.models.signature import Signature
from cuvee.models.stored import Ensemble, StoredEnsemble, partition_by_tree
from cuvee.models.trees import TreeEnsemble, check_size
from cuvee.session import map_concurrently, create_small_df
from cuvee.sources.tables import SCHEMAS, read_table
from cuvee.sources.warehouse import NotFound, Warehouse
from cuvee.tracking.runlog import RunLog, now

CHAMPION = "champion"
CHALLENGER = "challenger"
BASELINE = "baseline"

# The `signature` column lists a version's inputs; this tag records its output.
OUTPUT_TAG = "signature_output"

# Holds the tree count for versions whose trees are stored in chunks (multiple rows per tree).
CHUNKED_TREES_TAG = "pieced_trees"

TABLES = ("registered_models", "model_versions", "model_trees")


@dataclass(frozen=True)
class Version:
    version_id: int
    model_name: str
    version_no: int
    learner: str
    tags: Mapping[str, str] = field(compare=False)
    signature: Signature

    @classmethod
    def from_row(cls, row: Row) -> "Version":
        tags = row.tags or {}
        signature = Signature.from_records(row.signature, tags.get(OUTPUT_TAG))
        return cls(
            row.version_id, row.model_name, row.version_no, row.learner, tags, signature
        )


class Registry:
    """A read-only model registry that loads its tables through `table(name)`."""

    def __init__(self, spark: SparkSession, table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = table

    @staticmethod
    def in_folder(spark: SparkSession, data_dir: str) -> "Registry":
        return Registry(spark, partial(read_table, spark, data_dir))

    def versions_where(self, condition: Column) -> list[Version]:
        """Return the versions that match `condition`, sorted by version number."""
        rows = self.table("model_versions").where(condition).collect()
        return sorted(
            map(Version.from_row, rows), key=lambda version: version.version_no
        )

    def versions(self, model_name: str) -> list[Version]:
        return self.versions_where(col("model_name") == model_name)

    def version(self, model_name: str, version_no: int | None = None) -> Version:
        """Return the version with the given number, or the latest version by default."""
        for version in reversed(self.versions(model_name)):
            if version_no in (None, version.version_no):
                return version
        requested = "versions" if version_no is None else f"version {version_no}"
        raise NotFound(f"Model {model_name!r} has no {requested}")

    def alias_id(self, model_name: str, alias: str) -> int | None:
        models = self.table("registered_models").where(col("model_name") == model_name)
        rows = models.select(f"{alias}_id").collect()
        return rows[0][0] if rows else None

    def holder(self, model_name: str, alias: str) -> Version:
        """Return the version that `alias` points to."""
        version_id = self.alias_id(model_name, alias)
        matches = self.versions_where(col("version_id") == lit(version_id).cast("long"))
        if not matches:
            raise NotFound(f"Model {model_name!r} has no {alias}")
        return matches[0]

    def incumbent(self, model_name: str) -> tuple[str, Version]:
        """Return the role and version to compare a challenger against.

        This is the champion if there is one, otherwise the latest baseline.
        """
        if self.alias_id(model_name, CHAMPION) is not None:
            return CHAMPION, self.holder(model_name, CHAMPION)
        baselines = [
            v for v in self.versions(model_name) if v.tags.get(BASELINE) == "true"
        ]
        if not baselines:
            raise NotFound(
                f"Model {model_name!r} has neither a champion nor a baseline"
            )
        return BASELINE, baselines[-1]

    def load(self, version: Version) -> Ensemble | PythonModel:
        if version.learner == PYTHON:
            return PythonModel.load(
                self.spark, version.tags["address"], version.signature
            )
        trees = self.table("model_trees").where(col("version_id") == version.version_id)
        n_nodes = trees.agg(F.sum(size("nodes"))).first()[0]
        if not n_nodes:
            raise NotFound(
                f"No trees saved for {version.model_name!r} {version.version_no}"
            )
        if n_trees := int(version.tags.get(CHUNKED_TREES_TAG, 0)):
            chunks = partition_by_tree(trees, total_nodes=n_nodes)
            return StoredEnsemble.write(
                version.learner, version.signature, n_trees, chunks
            )
        check_size(n_nodes)
        nodes = trees.select("tree_no", "nodes").toArrow().sort_by("tree_no")["nodes"]
        return TreeEnsemble.from_nodes(version.learner, version.signature, nodes)

    def load_alias(self, model_name: str, alias: str) -> Ensemble | PythonModel:
        return self.load(self.holder(model_name, alias))


class StoredRegistry(Registry):
    """A writable registry backed by a warehouse. Each change is one atomic table write."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark,
            lambda name: warehouse.table(name).read_or_empty(SCHEMAS[name]),
        )
        self._warehouse = warehouse

    @staticmethod
    def imported(warehouse: Warehouse, source: Registry) -> "StoredRegistry":
        """Create the warehouse's registry as a copy of `source`."""
        map_concurrently(
            warehouse.spark,
            lambda name: warehouse.table(name).replace(source.table(name)),
            TABLES,
        )
        return StoredRegistry(warehouse)

    def register(
        self,
        model_name: str,
        run_id: str,
        description: str,
        tags: Mapping[str, str] | None = None,
    ) -> Version:
        """Register a logged run's model as the next version. Registering it again is a no-op."""
        existing_versions = self.versions(model_name)
        for version in existing_versions:
            if version.tags.get("run_id") == run_id:
                return version
        trees = RunLog(self._warehouse).models().where(col("run_id") == run_id)
        metadata = (
            trees.where(col("tree_no") == 0)
            .select("learner", "signature", "output")
            .first()
        )
        if not metadata:
            raise NotFound(f"Run {run_id} has saved no model")
        signature = Signature.from_records(metadata.signature, metadata.output)
        tags = {**(tags or {}), "run_id": run_id}
        n_rows, n_trees = trees.agg(count("*"), count_distinct("tree_no")).first()
        if n_rows > n_trees:
            trees, tags[CHUNKED_TREES_TAG] = partition_by_tree(trees), str(n_trees)
        version = _build_next_version(
            existing_versions, model_name, metadata.learner, tags, signature
        )
        version_id = lit(version.version_id).cast("long")
        tree_id = xxhash64(version_id, "tree_no", "nodes")
        self._warehouse.table("model_trees").append(
            trees.select(
                tree_id.alias("tree_id"),
                version_id.alias("version_id"),
                "tree_no",
                "nodes",
            )
        )
        self._add(version, description)
        return version

    def register_classifier(
        self,
        model_name: str,
        classifier: Classifier,
        signature: Signature,
        description: str,
    ) -> Version:
        """Save an arbitrary Python model and register it as the next version."""
        folder = self._warehouse.folder / "python_models" / uuid.uuid4().hex
        tags = {"address": save_classifier(classifier, folder)}
        version = _build_next_version(
            self.versions(model_name), model_name, PYTHON, tags, signature
        )
        self._add(version, description)
        return version

    def set_alias(self, alias: str, version: Version) -> None:
        assignment = {
            "model_name": version.model_name,
            "version_id": version.version_id,
        }
        ddl = "model_name string, version_id bigint"
        self.set_aliases(alias, create_small_df(self.spark, [assignment], ddl))

    def set_aliases(self, alias: str, assignments: DataFrame) -> None:
        """Point `alias` to the given `version_id` per `model_name`, preserving other aliases."""
        models = self.table("registered_models")
        updated = models.join(
            assignments.select("model_name", "version_id"), "model_name", "full"
        )
        updated = updated.withColumn(
            f"{alias}_id", coalesce("version_id", f"{alias}_id")
        )
        self._warehouse.table("registered_models").replace(
            updated.select(*models.columns)
        )

    def set_tags(self, tag: str, values: DataFrame) -> None:
        """Set `tag` to the given `value` per `version_id`, preserving other tags."""
        versions = self.table("model_versions")
        entry = create_map(lit(tag), "value")
        other_tags = map_filter("tags", lambda name, _: name != tag)
        tags = when(col("value").isNull(), col("tags")).otherwise(
            coalesce(map_concat(other_tags, entry), entry)
        )
        joined = versions.join(
            values.select("version_id", "value"), "version_id", "left"
        )
        self._warehouse.table("model_versions").replace(
            joined.withColumn("tags", tags).select(*versions.columns)
        )

    def _add(self, version: Version, description: str) -> None:
        """Add a version, writing its row last so readers never see it without its model."""
        model_record = {"model_name": version.model_name}
        models = self.table("registered_models")
        if models.where(col("model_name") == version.model_name).isEmpty():
            self._append_record("registered_models", model_record)
        version_fields = {
            "version_id": version.version_id,
            "version_no": version.version_no,
            "learner": version.learner,
            "created_at": now(),
            "description": description,
            "tags": version.tags,
            "signature": version.signature.to_records(),
        }
        self._append_record("model_versions", {**model_record, **version_fields})

    def _append_record(self, table: str, record: Mapping) -> None:
        df = self.table(table).unionByName(
            create_small_df(self.spark, [record], SCHEMAS[table])
        )
        self._warehouse.table(table).replace(df.coalesce(1))


def _build_next_version(
    existing_versions: list[Version],
    model_name: str,
    learner: str,
    tags: Mapping[str, str],
    signature: Signature,
) -> Version:
    version_no = (
        max((version.version_no for version in existing_versions), default=0) + 1
    )
    tags = {**tags, OUTPUT_TAG: signature.output}
    return Version(
        uuid.uuid4().int >> 65, model_name, version_no, learner, tags, signature
    )
