"""Tests for the graph model definitions."""

import pytest

from lakeloom.model import rules
from lakeloom.model.insurance import (
    FOREIGN_KEYS,
    HAS_TERMINATION,
    INSURANCE,
    OWNS,
    PARTY,
    POLICY,
)
from lakeloom.model.specs import ONE_TO_ONE, GraphModel, Relationship


def test_insurance_model_is_complete():
    assert (
        len(INSURANCE.entities),
        len(INSURANCE.relationships),
        len(FOREIGN_KEYS),
    ) == (13, 12, 18)
    assert [
        rel for rel in INSURANCE.relationships if rel.cardinality == ONE_TO_ONE
    ] == [HAS_TERMINATION]
    assert all(key.column in key.child.columns for key in FOREIGN_KEYS)
    assert set(rules.KEY_RULES.values()) == set(INSURANCE.entities)


def test_parents_first_returns_topological_order():
    order = INSURANCE.parents_first()
    assert all(
        order.index(rel.parent) < order.index(rel.child)
        for rel in INSURANCE.relationships
    )


def test_invalid_model_definitions_are_rejected():
    with pytest.raises(ValueError, match="not in the model"):
        GraphModel((PARTY,), (OWNS,))
    with pytest.raises(ValueError, match="label"):
        GraphModel((PARTY, PARTY), ())
    with pytest.raises(ValueError, match="cardinality"):
        Relationship(PARTY, POLICY, "party_sk", "OWNS", "M:N")
