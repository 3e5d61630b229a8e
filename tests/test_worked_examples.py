"""Tests with hand-computed expected results for queries otherwise only compared against SQL. All data is synthetic."""

from datetime import date

import pytest

from lakeloom.model.insurance import (
    AGENT,
    AGENT_EVENT,
    CALL,
    CALL_TYPE,
    CLAIM,
    PARTY,
    PAYMENT,
    POLICY,
    PRODUCT,
    TERMINATION,
)
from lakeloom.plans.catalog import QUERIES
from tests.builders import day, hour, write_extracts
from tests.compare import to_multiset, collect_rows, running_ahead

EXAMPLES = {}


def register_example(name, expected, tables=None, files=None, grants=()):
    EXAMPLES[name] = (tables or {}, files, grants), expected


register_example(
    "customer_360",
    [("a", "New", 1, 2, 30, 1, 2, hour(9)), ("b", None, 0, 0, 0, 0, 0, None)],
    {
        PARTY: (
            "party_sk party_bk party_name effective_dtm",
            [(1, "a", "New", hour(2)), (2, "a", "Old", hour(1)), (3, "b", None, None)],
        ),
        POLICY: ("policy_sk policy_bk party_sk", [(1, "p", 1), (2, "p", 2)]),
        CLAIM: ("claim_sk policy_sk claimed_amt", [(1, 1, 10), (1, 1, 10), (2, 2, 20)]),
        CALL: (
            "route_call_sk customer_sk call_start_dtm",
            [(1, 1, hour(5)), (2, 2, hour(9))],
        ),
    },
    {("service_request", "f"): ["service_request_sk,party_sk", "1,2", "01,2"]},
)
STEPS = {
    AGENT: ("agent_sk team_name", [(7, "x"), (8, "x")]),
    AGENT_EVENT: (
        "agent_event_sk route_call_sk agent_sk event_start_dtm event_duration_sec",
        [
            (5, 1, 7, hour(1), 10),
            (4, 1, 7, hour(2), -5),
            (3, 1, 9, hour(3), 20),
            (2, 1, 8, hour(4), None),
        ],
    ),
    CALL: ("route_call_sk customer_sk call_type_sk", [(1, 5, 3), (2, None, 4)]),
    CALL_TYPE: ("call_type_sk call_type_name", [(3, "Billing")]),
    TERMINATION: (
        "route_call_sk call_outcome_cd load_dt",
        [(1, "OPEN", day(1)), (1, "DONE", day(2))],
    ),
}
register_example(
    "call_journeys",
    [(1, 5, "Billing", 4, 30, [7, 9, 8], "DONE"), (2, None, None, 0, 0, [], None)],
    STEPS,
)
register_example("agent_handoff_edges", [(7, 8, 1, 1, True)], STEPS)
register_example(
    "product_claim_rollup",
    [
        ("product", "AUTO", 1, 1, 1, 100, 70),
        ("product", "UNKNOWN", 2, 0, 0, 0, 0),
        ("lob", "AUTO", None, 1, 1, 100, 70),
        ("lob", "UNKNOWN", None, 0, 0, 0, 0),
        ("total", None, None, 1, 1, 100, 70),
    ],
    {
        PRODUCT: ("product_sk lob_cd", [(1, " auto"), (2, "")]),
        POLICY: ("policy_sk product_sk", [(1, 1), (2, 9)]),
        CLAIM: ("claim_sk policy_sk claimed_amt", [(1, 1, 100), (2, 2, 5)]),
        PAYMENT: (
            "payment_sk claim_sk payment_amt payment_status_cd",
            [(1, 1, 30, "PAID"), (2, 1, 40, "paid"), (3, 1, 9, "VOID")],
        ),
    },
)
register_example(
    "calls_after_claim",
    [(1, 5, 2, 60, hour(24)), (2, None, 0, 0, None)],
    {
        CLAIM: ("claim_sk party_sk reported_dt", [(1, 5, day(2)), (2, None, day(2))]),
        CALL: (
            "route_call_sk customer_sk call_start_dtm total_duration_sec",
            [
                (1, 5, hour(23), 1),
                (2, 5, hour(24), 60),
                (3, 5, hour(359), -1),
                (4, 5, hour(360), 1),
            ],
        ),
    },
)
register_example(
    "claim_policy_as_of",
    [
        (1, 1, 1, 10, "same"),
        (2, 1, 2, 20, "other"),
        (3, 1, None, None, "none_in_force"),
        (4, 9, None, None, "unknown"),
    ],
    {
        POLICY: (
            "policy_sk policy_bk annual_premium_amt effective_dtm expiry_dtm",
            [(1, "p", 10, hour(1), hour(48)), (2, "p", 20, hour(48), None)],
        ),
        CLAIM: (
            "claim_sk policy_sk loss_dt",
            [(1, 1, day(2)), (2, 1, day(3)), (3, 1, day(1)), (4, 9, day(2))],
        ),
    },
)
register_example(
    "claim_coverage_check",
    [
        (1, 1, 150, 2, 150, "covered"),
        (2, 1, 150, 1, 50, "over_limit"),
        (3, 1, 1, 0, None, "not_in_force"),
        (4, 2, 1, 0, None, "no_cover"),
        (5, 3, 1, 1, None, "covered"),
        (6, 1, 1, 0, None, "unknown"),
    ],
    {
        CLAIM: (
            "claim_sk policy_sk claimed_amt loss_dt",
            [
                (1, 1, 150, day(5)),
                (2, 1, 150, day(6)),
                (3, 1, 1, day(1)),
                (4, 2, 1, day(5)),
                (5, 3, 1, day(5)),
            ]
            + [(6, 1, 1, None)],
        )
    },
    {
        ("coverage", "f"): [
            "coverage_sk,policy_sk,coverage_limit_amt,effective_dt,expiration_dt",
            *(
                "1,1,100,2024-01-02,2024-01-05",
                "2,1,50,2024-01-05,",
                "3,1,7,2024-01-09,2024-01-02",
                "4,3,,2024-01-01,",
            ),
        ]
    },
)
register_example(
    "service_request_mart_job",
    [
        ("month", 2024, 1, "January", "BILLING", 1, 1, 2, 4.0),
        ("month", 2024, 1, "February", "BILLING", 1, 1, 0, 1.0),
        ("quarter", 2024, 1, None, "BILLING", 2, 1, 2, 2.5),
        ("year", 2024, None, None, "BILLING", 2, 1, 2, 2.5),
        ("total", None, None, None, "BILLING", 2, 1, 2, 2.5),
        ("total", None, None, None, "UNKNOWN", 1, 0, -1, None),
    ],
    files={
        ("service_request", "f"): ["service_request_sk,request_type_cd", "1, billing"],
        ("fact_service_request", "f"): [
            "service_fact_sk,date_sk,service_request_sk,resolution_hrs,request_count",
            *("1,20240131,1,4,2", "2,20240229,1,1,", "3,20240230,9,,-1"),
        ],
    },
)
register_example(
    "dq_cascade_rejects",
    [
        ("policies", 1, 1, "OWNS", 9),
        ("fact_claim", 3, 2, "GENERATES_CLAIM", 1),
        ("claim_payment", 5, 3, "HAS_PAYMENT", 3),
    ],
    {
        POLICY: ("policy_sk party_sk product_sk", [(1, 9, 9), (2, None, None)]),
        CLAIM: ("claim_sk policy_sk", [(3, 1), (4, 2)]),
        PAYMENT: ("payment_sk claim_sk", [(5, 3), (6, 4)]),
    },
)
register_example(
    "one_to_one_gate_by_day",
    [
        (day(1), 0, 1, 1, 0, False),
        (day(2), 0, 0, 0, 0, True),
        (day(3), 1, 0, 0, 1, False),
    ],
    {
        CALL: ("route_call_sk load_dt", [(1, day(1)), (2, day(2))]),
        TERMINATION: (
            "termination_call_sk route_call_sk load_dt",
            [(12, 2, day(1)), (11, 1, day(2)), (11, 1, day(3)), (13, None, day(3))],
        ),
    },
)
register_example(
    "obsolete_grants",
    [("silver.customers", "ann", "SELECT")],
    grants=[
        ("ann", "SELECT", table)
        for table in (
            "silver.customers",
            "silver.customers",
            "bronze.party",
            "silver.cc_calls",
            "silver.date",
        )
        + (
            "framework.audit_log",
            "framework.quality_log",
            "framework.party_quarantine",
            "silver.canonical_party",
        )
    ],
)
CALL_CENTER_FILES = {
    ("cc_agents", "f"): ["TID", "5", "6"],
    ("cc_calls", "f"): [
        "RCalKey,AgntSkllTrgtID,Area Code",
        "1,5,030",
        "2,5.0,40",
        "3,7,40",
        "4,5,40",
    ],
}
register_example(
    "misspelled_foreign_keys",
    [("cc_calls", "AgntSkllTrgtID", "5.0", "5", 1)],
    files=CALL_CENTER_FILES,
)
register_example(
    "csv_inference_losses",
    [("cc_calls", "area code", "int", 4, 1, 0)],
    files=CALL_CENTER_FILES,
)
register_example(
    "browse_neighbourhood",
    [
        (*start, hop, "Agent", "5", "HANDLED", "Call", call, day(1), day(2))
        for start, hop, call in [(("Agent", "5"), 1, "1"), (("Agent", "5"), 1, "4")]
        + [(("Call", "1"), 1, "1"), (("Call", "1"), 2, "4")]
    ],
    files=CALL_CENTER_FILES,
)
register_example(
    "node_property_changes",
    [("Party", "1", "party_name", "Old", None)],
    {
        PARTY: (
            "party_sk party_name load_dt",
            [(1, "Old", day(1)), (1, None, date(2024, 10, 1)), (2, "Kept", day(1))],
        )
    },
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {
        name: write_extracts(tmp_path_factory.mktemp(name), *inputs)
        for name, (inputs, _) in EXAMPLES.items()
    }
    with running_ahead(
        request, lambda name: collect_rows(QUERIES[name](spark, data_dirs[name]))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(EXAMPLES[name][1])
