"""Schema registry for the insurance and contact-centre tables: columns, keys and relationships."""

from lakeloom.model.specs import (
    ONE_TO_ONE,
    TIMESTAMP,
    TIMESTAMP_SECONDS,
    Entity,
    Field,
    ForeignKey,
    GraphModel,
    Relationship,
)

KEY_TYPE = "bigint"
INTEGER_TYPE = "int"
AMOUNT_TYPE = "decimal(18,2)"
DATE_TYPE = "date"

# Each entity's columns in source order, with their data types and maximum string lengths.
PARTY = Entity(
    "party",
    "Party",
    (
        Field("party_sk", KEY_TYPE),
        Field("enterprise_customer_id", max_length=100),
        Field("party_bk", max_length=100),
        Field("party_name", max_length=255),
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("date_of_birth", DATE_TYPE),
        Field("email_address", max_length=255),
        Field("phone_number", max_length=50),
        Field("party_status_cd", max_length=20),
        Field("party_type_cd", max_length=20),
        Field("preferred_language_cd", max_length=10),
        Field("effective_dtm", TIMESTAMP),
        Field("expiry_dtm", TIMESTAMP),
        Field("current_ind", max_length=1),
        Field("created_dtm", TIMESTAMP),
        Field("updated_dtm", TIMESTAMP),
    ),
)

POLICY = Entity(
    "policies",
    "Policy",
    (
        Field("policy_sk", KEY_TYPE),
        Field("enterprise_policy_id", max_length=100),
        Field("policy_bk", max_length=100),
        Field("party_sk", KEY_TYPE),
        Field("product_sk", KEY_TYPE),
        Field("property_sk", KEY_TYPE),
        Field("policy_number", max_length=100),
        Field("policy_type_cd", max_length=50),
        Field("policy_status_cd", max_length=20),
        Field("policy_start_dt", DATE_TYPE),
        Field("policy_end_dt", DATE_TYPE),
        Field("annual_premium_amt", AMOUNT_TYPE),
        Field("effective_dtm", TIMESTAMP),
        Field("expiry_dtm", TIMESTAMP),
        Field("current_ind", max_length=1),
    ),
)

PRODUCT = Entity(
    "product",
    "Product",
    (
        Field("product_sk", KEY_TYPE),
        Field("enterprise_product_id", max_length=100),
        Field("product_bk", max_length=100),
        Field("product_code", max_length=50),
        Field("product_name", max_length=255),
        Field("product_category_cd", max_length=50),
        Field("lob_cd", max_length=50),
        Field("active_ind", max_length=1),
        Field("effective_dt", DATE_TYPE),
    ),
)

COVERAGE = Entity(
    "coverage",
    "Coverage",
    (
        Field("coverage_sk", KEY_TYPE),
        Field("policy_sk", KEY_TYPE),
        Field("coverage_code", max_length=50),
        Field("coverage_name", max_length=255),
        Field("coverage_type_cd", max_length=50),
        Field("coverage_limit_amt", AMOUNT_TYPE),
        Field("deductible_amt", AMOUNT_TYPE),
        Field("effective_dt", DATE_TYPE),
        Field("expiration_dt", DATE_TYPE),
    ),
)

SERVICE_REQUEST = Entity(
    "service_request",
    "ServiceRequest",
    (
        Field("service_request_sk", KEY_TYPE),
        Field("party_sk", KEY_TYPE),
        Field("policy_sk", KEY_TYPE),
        Field("request_number", max_length=100),
        Field("request_type_cd", max_length=50),
        Field("request_status_cd", max_length=20),
        Field("opened_dtm", TIMESTAMP_SECONDS),
        Field("closed_dtm", TIMESTAMP_SECONDS),
        Field("resolution_hrs", INTEGER_TYPE),
    ),
)

SERVICE_WORK = Entity(
    "fact_service_request",
    "FactServiceRequest",
    (
        Field("service_fact_sk", KEY_TYPE),
        Field("date_sk", KEY_TYPE),
        Field("party_sk", KEY_TYPE),
        Field("policy_sk", KEY_TYPE),
        Field("service_request_sk", KEY_TYPE),
        Field("resolution_hrs", INTEGER_TYPE),
        Field("request_count", INTEGER_TYPE),
    ),
)

CLAIM = Entity(
    "fact_claim",
    "FactClaim",
    (
        Field("claim_sk", KEY_TYPE),
        Field("enterprise_claim_id", max_length=100),
        Field("policy_sk", KEY_TYPE),
        Field("party_sk", KEY_TYPE),
        Field("claim_number", max_length=100),
        Field("claim_type_cd", max_length=50),
        Field("claim_status_cd", max_length=20),
        Field("loss_dt", DATE_TYPE),
        Field("reported_dt", DATE_TYPE),
        Field("closed_dt", DATE_TYPE),
        Field("claimed_amt", AMOUNT_TYPE),
        Field("approved_amt", AMOUNT_TYPE),
        Field("settlement_amt", AMOUNT_TYPE),
        Field("fraud_ind", max_length=1),
    ),
)

PAYMENT = Entity(
    "claim_payment",
    "ClaimPayment",
    (
        Field("payment_sk", KEY_TYPE),
        Field("claim_sk", KEY_TYPE),
        Field("payment_number", max_length=100),
        Field("payment_amt", AMOUNT_TYPE),
        Field("payment_dt", DATE_TYPE),
        Field("payment_status_cd", max_length=20),
        Field("payment_type_cd", max_length=20),
    ),
)

CALL_TYPE = Entity(
    "call_types",
    "CallType",
    (
        Field("call_type_sk", KEY_TYPE),
        Field("call_type_cd", max_length=32),
        Field("call_type_name", max_length=255),
        Field("call_category_cd", INTEGER_TYPE),
        Field("active_ind", INTEGER_TYPE),
    ),
)

CALL = Entity(
    "route_call_details",
    "RouteCallDetail",
    (
        Field("route_call_sk", KEY_TYPE),
        Field("contact_id", max_length=100),
        Field("customer_sk", KEY_TYPE),
        Field("call_type_sk", KEY_TYPE),
        Field("routing_queue_cd", max_length=100),
        Field("routing_profile_cd", max_length=100),
        Field("channel_cd", max_length=20),
        Field("call_start_dtm", TIMESTAMP),
        Field("call_end_dtm", TIMESTAMP),
        Field("total_duration_sec", INTEGER_TYPE),
        Field("transfer_ind", max_length=1),
    ),
)

TERMINATION = Entity(
    "terminate_calls",
    "TerminationCallDetail",
    (
        Field("termination_call_sk", KEY_TYPE),
        Field("route_call_sk", KEY_TYPE),
        Field("contact_id"),
        Field("termination_reason_cd"),
        Field("disconnect_party_cd"),
        Field("call_outcome_cd"),
        Field("termination_dtm", TIMESTAMP),
    ),
)

AGENT = Entity(
    "agents",
    "Agent",
    (
        Field("agent_sk", KEY_TYPE),
        Field("agent_id", max_length=100),
        Field("agent_name", max_length=255),
        Field("team_name", max_length=100),
        Field("manager_name", max_length=255),
        Field("agent_status_cd", max_length=20),
        Field("region_cd", max_length=50),
    ),
)

AGENT_EVENT = Entity(
    "agent_event_details",
    "AgentEventDetail",
    (
        Field("agent_event_sk", KEY_TYPE),
        Field("contact_id"),
        Field("agent_sk", KEY_TYPE),
        Field("route_call_sk", KEY_TYPE),
        Field("event_type_cd"),
        Field("event_start_dtm", TIMESTAMP),
        Field("event_end_dtm", TIMESTAMP),
        Field("event_duration_sec", INTEGER_TYPE),
    ),
)

# These two dimensions are referenced by foreign keys but are not provided by any source.
PROPERTY = Entity(
    "property",
    "Property",
    (
        Field("property_sk", KEY_TYPE),
        Field("property_type_cd"),
        Field("city_nm"),
        Field("state_cd"),
    ),
)

CALENDAR_DAY = Entity(
    "date",
    "Date",
    (
        Field("date_sk", KEY_TYPE),
        Field("calendar_dt", DATE_TYPE),
        Field("month_nm"),
        Field("quarter_nbr", INTEGER_TYPE),
        Field("year_nbr", INTEGER_TYPE),
    ),
)

# The relationships that become edges: parent, child, the child's foreign key and the edge type.
OWNS = Relationship(PARTY, POLICY, "party_sk", "OWNS")
PRODUCT_FOR = Relationship(PRODUCT, POLICY, "product_sk", "PRODUCT_FOR")
HAS_COVERAGE = Relationship(POLICY, COVERAGE, "policy_sk", "HAS_COVERAGE")
RAISES = Relationship(PARTY, SERVICE_REQUEST, "party_sk", "RAISES")
GENERATES_EVENT = Relationship(
    SERVICE_REQUEST, SERVICE_WORK, "service_request_sk", "GENERATES_EVENT"
)
GENERATES_CLAIM = Relationship(POLICY, CLAIM, "policy_sk", "GENERATES_CLAIM")
HAS_PAYMENT = Relationship(CLAIM, PAYMENT, "claim_sk", "HAS_PAYMENT")
MAKES_CONTACT = Relationship(PARTY, CALL, "customer_sk", "MAKES_CONTACT")
CLASSIFIES = Relationship(CALL_TYPE, CALL, "call_type_sk", "CLASSIFIES")
HAS_AGENT_EVENT = Relationship(CALL, AGENT_EVENT, "route_call_sk", "HAS_AGENT_EVENT")
PERFORMS = Relationship(AGENT, AGENT_EVENT, "agent_sk", "PERFORMS")
HAS_TERMINATION = Relationship(
    CALL, TERMINATION, "route_call_sk", "HAS_TERMINATION", ONE_TO_ONE
)

INSURANCE = GraphModel(
    entities=(
        PARTY,
        POLICY,
        PRODUCT,
        COVERAGE,
        SERVICE_REQUEST,
        SERVICE_WORK,
        CLAIM,
        PAYMENT,
        CALL_TYPE,
        CALL,
        TERMINATION,
        AGENT,
        AGENT_EVENT,
    ),
    relationships=(
        OWNS,
        PRODUCT_FOR,
        HAS_COVERAGE,
        RAISES,
        GENERATES_EVENT,
        GENERATES_CLAIM,
        HAS_PAYMENT,
        MAKES_CONTACT,
        CLASSIFIES,
        HAS_AGENT_EVENT,
        PERFORMS,
        HAS_TERMINATION,
    ),
)

# These entities arrive only as CSV. The rest form the core model and also arrive as typed extracts.
CSV_ENTITIES = (COVERAGE, SERVICE_REQUEST, SERVICE_WORK)
CORE = INSURANCE.without(*CSV_ENTITIES)

# Products, call types and agents are supernodes, so paths through them carry no customer-specific information.
CUSTOMER_SIDE = CORE.without(PRODUCT, CALL_TYPE, AGENT)

# All declared foreign keys: the relationships, plus six that do not produce edges.
FOREIGN_KEYS = (
    *INSURANCE.relationships,
    ForeignKey(PARTY, CLAIM, "party_sk"),
    ForeignKey(PARTY, SERVICE_WORK, "party_sk"),
    ForeignKey(POLICY, SERVICE_REQUEST, "policy_sk"),
    ForeignKey(POLICY, SERVICE_WORK, "policy_sk"),
    ForeignKey(PROPERTY, POLICY, "property_sk"),
    ForeignKey(CALENDAR_DAY, SERVICE_WORK, "date_sk"),
)

# Foreign keys inferred from column names and not yet confirmed by the source owners.
UNCONFIRMED_KEYS = (
    HAS_PAYMENT,
    MAKES_CONTACT,
    CLASSIFIES,
    HAS_TERMINATION,
    PERFORMS,
    HAS_AGENT_EVENT,
)

# The column holding each entity's event time, as opposed to its ingestion time. Call types and agents have
# no event-time column.
EVENT_TIMES = {
    PARTY: "effective_dtm",
    POLICY: "effective_dtm",
    PRODUCT: "effective_dt",
    COVERAGE: "effective_dt",
    SERVICE_REQUEST: "opened_dtm",
    SERVICE_WORK: "date_sk",
    CLAIM: "reported_dt",
    PAYMENT: "payment_dt",
    CALL: "call_start_dtm",
    TERMINATION: "termination_dtm",
    AGENT_EVENT: "event_start_dtm",
}

# The business key shared by all versions of a customer or policy.
BUSINESS_KEYS = {PARTY: "party_bk", POLICY: "policy_bk"}

# Columns that link rows by value even when a foreign key is missing, mapped to the entities that have them.
SHARED_ATTRIBUTES = {
    "party_bk": (PARTY,),
    "policy_bk": (POLICY,),
    "contact_id": (CALL, TERMINATION, AGENT_EVENT),
}

VIRTUAL_ASSISTANT_SK = 1
