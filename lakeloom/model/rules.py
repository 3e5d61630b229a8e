"""Catalogue of data-quality rules and the dispositions for rows that fail them."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from lakeloom.model import insurance
from lakeloom.model.specs import LOAD_DATE, Entity, GraphModel

ACCEPT = "accept"
FLAG = "flag"
DEDUPLICATE = "deduplicate"
QUARANTINE = "quarantine"
REJECT = "reject"
HOLD = "hold"
NONCONFORMING = "nonconforming"

# Rows with these dispositions are still written to the target table.
RETAINED_DISPOSITIONS = (ACCEPT, FLAG)
# Rows with these dispositions await manual review of their values, their source file or the canonical model.
REVIEW_DISPOSITIONS = (QUARANTINE, HOLD, NONCONFORMING)

CRITICAL = "Critical"
HIGH = "High"


@dataclass(frozen=True)
class Rule:
    """Rule metadata recorded in the quality log."""

    rule_id: str
    level: str
    severity: str


# Rule ids, levels and severities as published by the data owners.
SCHEMA_MATCHES = Rule("ENG_ING_002", "Schema", CRITICAL)
MANDATORY = Rule("ENG_DQ_R01", "Record", CRITICAL)
DATATYPE = Rule("ENG_DQ_R02", "Record", CRITICAL)
DUPLICATE_KEY = Rule("ENG_DQ_R05", "Record", HIGH)
ROW_COUNT_RECONCILIATION = Rule("ENG_ING_004", "Reconciliation", CRITICAL)
DUPLICATE_ROWS = Rule("ENG_ING_005", "Reconciliation", CRITICAL)
NULL_ROWS = Rule("ENG_ING_006", "Reconciliation", CRITICAL)
LAYER_RECONCILIATION = Rule("ENG_DQ_MED01", "Medallion", CRITICAL)
CANONICAL = Rule("ENG_DQ_CAN01", "Canonical", CRITICAL)

# Key existence and uniqueness rules ENG_DQ_REF01 to ENG_DQ_REF14, in order. The policy key has two published rules.
KEY_RULES = {
    Rule(f"ENG_DQ_REF{number:02d}", "Referential", HIGH): entity
    for number, entity in enumerate(
        (
            insurance.PARTY,
            insurance.POLICY,
            insurance.POLICY,
            insurance.PRODUCT,
            insurance.COVERAGE,
            insurance.CALL_TYPE,
            insurance.SERVICE_REQUEST,
            insurance.SERVICE_WORK,
            insurance.CLAIM,
            insurance.PAYMENT,
            insurance.AGENT,
            insurance.AGENT_EVENT,
            insurance.CALL,
            insurance.TERMINATION,
        ),
        start=1,
    )
}

# Required columns in addition to each table's primary key.
MANDATORY_COLUMNS = {
    insurance.PARTY: ("party_bk", "party_name"),
    insurance.POLICY: ("party_sk", "product_sk", "policy_number", "policy_start_dt"),
    insurance.CLAIM: ("policy_sk", "loss_dt", "claimed_amt"),
}

# The silver table of each canonical model.
CANONICAL_TABLES = {
    "Interaction": "canonical_interaction",
    "Party": "canonical_party",
    "Intent": "canonical_intent",
}

# Undeclared columns that a source file may add without being held for schema drift.
APPROVED_ADDITIONS = ("source_system_cd",)


def foreign_key_rule(entity: Entity) -> Rule:
    """Return the referential integrity rule violated by a row that references an unknown key of `entity`."""
    matching_rules = (
        rule for rule, rule_entity in KEY_RULES.items() if rule_entity == entity
    )
    return next(matching_rules, Rule(f"KEY_{entity.name.upper()}", "Referential", HIGH))


@dataclass(frozen=True)
class RuleSet:
    """Optional rules applied during promotion. Key, type, duplicate and foreign key checks always run.

    `schema` holds files with schema drift for the given entities, unless they only add the listed columns. `mandatory`
    lists the required columns. `canonical` separates out rows that do not conform to a canonical model. `keys` logs
    every key rule violation, and `reconciliation` reconciles duplicate rows, null rows and the two layers.
    """

    schema: Mapping[Entity, Sequence[str]] = field(default_factory=dict)
    mandatory: Mapping[Entity, Sequence[str]] = field(default_factory=dict)
    canonical: bool = False
    keys: bool = False
    reconciliation: bool = False

    NAMES = ("schema", "mandatory", "canonical", "keys", "reconciliation")

    @classmethod
    def published(cls, model: GraphModel, names: Collection[str] = NAMES) -> "RuleSet":
        """Build a rule set enabling `names` with the data owners' settings. Core extracts may include a load date."""
        approved_additions = {
            entity: (
                (*APPROVED_ADDITIONS, LOAD_DATE)
                if entity in insurance.CORE.entities
                else APPROVED_ADDITIONS
            )
            for entity in model.entities
            if entity in insurance.INSURANCE.entities
        }
        settings = {"schema": approved_additions, "mandatory": MANDATORY_COLUMNS}
        return cls(**{name: settings.get(name, True) for name in names})
