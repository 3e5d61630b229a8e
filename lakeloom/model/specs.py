"""Classes and constants for declaring a data model."""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import TopologicalSorter

LOAD_DATE = "load_dt"

# Metadata columns added during the load: record provenance and data-quality results.
SOURCE_FILE = "_source_file"
SOURCE_HEADER = "_source_header"
PROVENANCE_COLUMNS = (SOURCE_FILE, SOURCE_HEADER)
METADATA_COLUMNS = (*PROVENANCE_COLUMNS, "failed_rules", "disposition")

# Timestamps without a time zone. As strings, the first allows up to six fractional digits and the second allows none.
TIMESTAMP = "timestamp_ntz"
TIMESTAMP_SECONDS = "timestamp_ntz(0)"

ONE_TO_MANY = "1:M"
ONE_TO_ONE = "1:1"


def to_spark_type(data_type: str) -> str:
    """Return the Spark type for a declared data type."""
    return TIMESTAMP if data_type == TIMESTAMP_SECONDS else data_type


@dataclass(frozen=True)
class Field:
    """A column definition. `data_type` is a Spark type name or `TIMESTAMP_SECONDS`; `max_length` is in code points."""

    name: str
    data_type: str = "string"
    max_length: int | None = None


@dataclass(frozen=True)
class Entity:
    """A table whose rows become graph nodes with the given `label`. The first field is the primary key."""

    name: str
    label: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The declared schema as a Spark DDL string."""
        return ", ".join(
            f"`{field.name}` {to_spark_type(field.data_type)}" for field in self.fields
        )

    @property
    def types(self) -> dict[str, str]:
        """Data types by column name, including the optional trailing load date column."""
        return {field.name: field.data_type for field in self.fields} | {
            LOAD_DATE: "date"
        }


@dataclass(frozen=True)
class ForeignKey:
    """A column of `child` that references the primary key of `parent`."""

    parent: Entity
    child: Entity
    column: str


@dataclass(frozen=True)
class Relationship(ForeignKey):
    """A foreign key whose matches become edges, directed from parent to child unless `from_child` is set."""

    rel_type: str
    cardinality: str = ONE_TO_MANY
    from_child: bool = False

    def __post_init__(self) -> None:
        if self.cardinality not in (ONE_TO_MANY, ONE_TO_ONE):
            raise ValueError(
                f"{self.rel_type}: unknown cardinality {self.cardinality!r}"
            )

    @property
    def source(self) -> Entity:
        return self.child if self.from_child else self.parent

    @property
    def target(self) -> Entity:
        return self.parent if self.from_child else self.child


@dataclass(frozen=True)
class GraphModel:
    """The entities and relationships that make up one graph."""

    entities: tuple[Entity, ...]
    relationships: tuple[Relationship, ...]

    def __post_init__(self) -> None:
        if len({entity.label for entity in self.entities}) < len(self.entities):
            raise ValueError("every entity needs a label of its own")
        for relationship in self.relationships:
            if not {relationship.parent, relationship.child} <= set(self.entities):
                raise ValueError(
                    f"{relationship.rel_type} joins an entity that is not in the model"
                )

    @classmethod
    def of(cls, *relationships: Relationship) -> GraphModel:
        """Build a model from the given relationships and the entities they connect."""
        entities = dict.fromkeys(
            entity for rel in relationships for entity in (rel.parent, rel.child)
        )
        return cls(tuple(entities), relationships)

    @property
    def table_names(self) -> list[str]:
        return [entity.name for entity in self.entities]

    def without(self, *entities: Entity) -> GraphModel:
        """Return a copy of the model excluding the given entities and their relationships."""
        return GraphModel(
            tuple(entity for entity in self.entities if entity not in entities),
            tuple(
                rel
                for rel in self.relationships
                if rel.parent not in entities and rel.child not in entities
            ),
        )

    def parents_of(self, child: Entity) -> list[Relationship]:
        return [
            relationship
            for relationship in self.relationships
            if relationship.child == child
        ]

    def parents_first(self) -> list[Entity]:
        """Return the entities in topological order, parents first. Raises `graphlib.CycleError` if there is a cycle."""
        parents = {
            entity: [rel.parent for rel in self.parents_of(entity)]
            for entity in self.entities
        }
        return list(TopologicalSorter(parents).static_order())
