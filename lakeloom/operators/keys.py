"""Primary and foreign keys of a model's tables, cast to a common type."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructField

from lakeloom.errors import MissingColumnError
from lakeloom.frames import Tables, union_all
from lakeloom.functions.properties import node_id_sql
from lakeloom.functions.text import quote_sql_literal, quoted
from lakeloom.model.specs import METADATA_COLUMNS, Entity, ForeignKey, GraphModel
from lakeloom.operators.column_types import with_declared_types
from lakeloom.operators.joins import lookup
from lakeloom.operators.latest import get_latest_rows

KEYS_NOT_NULL = "parent_key IS NOT NULL AND child_key IS NOT NULL"

# Target number of rows whose keys one task aggregates in memory.
ROWS_PER_TASK = 500_000


class ModelKeys:
    """Key accessors for a model and its tables. Raises `MissingColumnError` if a primary or foreign key is missing.

    Keys are compared by their string ids, so `1` does not match `1.0`. If all key columns are integral, they are
    joined and shuffled as bigint, which gives the same matches at a fraction of the cost.

    In long-format output, `link` is an index into a list of foreign keys and `kind` an index into `model.entities`.
    """

    def __init__(self, model: GraphModel, tables: Tables):
        self.model = model
        self.tables = tables
        self.spark = tables[model.entities[0].name].sparkSession
        key_columns = [(entity, entity.key) for entity in model.entities]
        key_columns += [
            (relationship.child, relationship.column)
            for relationship in model.relationships
        ]
        key_types = [
            self._field(entity, column).dataType for entity, column in key_columns
        ]
        self.integral = all(
            isinstance(key_type, IntegralType) for key_type in key_types
        )

    @classmethod
    def declared(cls, model: GraphModel, tables: Tables) -> ModelKeys:
        """Build from stored, possibly string-typed tables, dropping load metadata and casting to the declared types."""

        def prepare_table(entity: Entity) -> DataFrame:
            df = tables[entity.name].drop(
                *(column for column in METADATA_COLUMNS if column not in entity.columns)
            )
            return with_declared_types(df, entity.types)

        return cls(
            model, {entity.name: prepare_table(entity) for entity in model.entities}
        )

    def of_latest_rows(self) -> ModelKeys:
        """Return a copy in which each child keeps only the foreign keys of its latest row."""
        tables = dict(self.tables)
        for entity in self.model.entities:
            if foreign_keys := [
                relationship.column for relationship in self.model.parents_of(entity)
            ]:
                tables[entity.name] = get_latest_rows(
                    tables[entity.name], entity.key, foreign_keys
                )
        latest_keys = ModelKeys(self.model, tables)
        latest_keys.tasks = self.tasks
        return latest_keys

    @cached_property
    def tasks(self) -> int:
        """Number of tasks to use for key aggregations.

        Adaptive query execution sizes partitions by compressed bytes, but keys are many times larger in a hash table.
        """
        row_count = self.all_keys().count()
        cores = self.spark.sparkContext.defaultParallelism
        return 1 + max(
            row_count // ROWS_PER_TASK, min(16 * row_count // ROWS_PER_TASK, cores - 1)
        )

    def lane_sql(self, *columns: str) -> str:
        """Return SQL hashing `columns` to a deterministic salt, `lane`, with enough buckets to balance the `tasks`."""
        return f"int(pmod(xxhash64({', '.join(columns)}), {16 * self.tasks})) AS lane"

    def key_sql(self, entity: Entity, column: str | None = None) -> str:
        """Return SQL that casts an entity's primary key, or one of its foreign keys, to the common type."""
        field = self._field(entity, column or entity.key)
        quoted_name = quoted(field.name)
        return (
            f"CAST({quoted_name} AS bigint)"
            if self.integral
            else node_id_sql(quoted_name, field.dataType)
        )

    def all_keys(self, entities: Collection[Entity] | None = None) -> DataFrame:
        """Return `kind` and `key` for every row of `entities` (default: all)."""
        return union_all(
            self.tables[entity.name].selectExpr(
                f"{index} AS kind", f"{self.key_sql(entity)} AS key"
            )
            for index, entity in enumerate(self.model.entities)
            if entities is None or entity in entities
        )

    def node_keys(self, entities: Collection[Entity] | None = None) -> DataFrame:
        """Return `kind` and `key` for every row with a non-null key, keeping duplicates."""
        return self.all_keys(entities).filter("key IS NOT NULL")

    def parent_keys(self, parent: Entity) -> DataFrame:
        """Return an entity's distinct non-null keys as `parent_key`."""
        keys_df = self.tables[parent.name].selectExpr(
            f"{self.key_sql(parent)} AS parent_key"
        )
        return keys_df.filter("parent_key IS NOT NULL").distinct()

    def keyed_children(self, fk: ForeignKey, *columns: str) -> DataFrame:
        """Return `parent_key` (foreign key), `child_key` (primary key) and `columns` where both keys are non-null."""
        fk_sql = self.key_sql(fk.child, fk.column)
        pk_sql = self.key_sql(fk.child)
        children_df = self.tables[fk.child.name]
        return children_df.selectExpr(
            f"{fk_sql} AS parent_key", f"{pk_sql} AS child_key", *columns
        ).filter(KEYS_NOT_NULL)

    def child_key_pairs(self, *columns: str) -> DataFrame:
        """Return `link`, `parent_key`, `child_key` and `columns` per child row and relationship, keeping null keys."""
        return self.roles(self.model.relationships, *columns, parents=False).drop(
            "is_parent"
        )

    def roles(
        self, foreign_keys: Sequence[ForeignKey], *columns: str, parents: bool = True
    ) -> DataFrame:
        """Unpivot to `link`, `is_parent`, `parent_key`, `child_key` and `columns` per row and related foreign key.

        Each table's key columns are scanned once, regardless of the number of foreign keys.
        """
        stacked_dfs = []
        for entity in self.model.entities:
            pk_sql, role_exprs = self.key_sql(entity), []
            for index, fk in enumerate(foreign_keys):
                if parents and fk.parent == entity:
                    role_exprs.append(f"{index}, true, {pk_sql}, NULL")
                if fk.child == entity:
                    role_exprs.append(
                        f"{index}, false, {self.key_sql(entity, fk.column)}, {pk_sql}"
                    )
            if role_exprs:
                stack_sql = f"stack({len(role_exprs)}, {', '.join(role_exprs)}) AS (link, is_parent, parent_key, child_key)"
                stacked_dfs.append(
                    self.tables[entity.name].selectExpr(stack_sql, *columns)
                )
        return union_all(stacked_dfs)

    def join_parents(self, how: str, *columns: str) -> DataFrame:
        """Return `link` and the `keyed_children` with (`left_semi`) or without (`left_anti`) a matching parent.

        Each relationship is joined separately, so the children of a small table, such as products, are not shuffled.
        """
        joined_dfs = []
        for index, relationship in enumerate(self.model.relationships):
            children_df = self.keyed_children(
                relationship, f"{index} AS link", *columns
            )
            joined_dfs.append(
                lookup(
                    children_df,
                    self.parent_keys(relationship.parent),
                    "parent_key",
                    how,
                )
            )
        return union_all(joined_dfs)

    def label_sql(self, kind: str = "kind") -> str:
        return lookup_by_position_sql(
            kind, (entity.label for entity in self.model.entities)
        )

    def rel_type_sql(self) -> str:
        return lookup_by_position_sql(
            "link", (relationship.rel_type for relationship in self.model.relationships)
        )

    def kind_sql(self, entities: Sequence[Entity]) -> str:
        """Return SQL for the `kind` of the entity at index `link` in `entities`."""
        return lookup_by_position_sql("link", map(self.model.entities.index, entities))

    def _field(self, entity: Entity, column: str) -> StructField:
        for field in self.tables[entity.name].schema:
            if field.name.lower() == column.lower():
                return field
        raise MissingColumnError(f"{entity.name} has no column {column!r}")


def lookup_by_position_sql(index_sql: str, values: Iterable[str | int]) -> str:
    """Return SQL that indexes an array of literals, so only the index is shuffled and strings are added afterwards."""
    literals = (
        quote_sql_literal(value) if isinstance(value, str) else str(value)
        for value in values
    )
    return f"array({', '.join(literals)})[{index_sql}]"
