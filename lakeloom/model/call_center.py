"""Data model of the legacy call-centre system. Its extracts are untyped, so keys are compared as exact strings.

Only primary and foreign keys are declared; all other columns become node properties.
"""

from lakeloom.model.specs import Entity, Field, GraphModel, Relationship

# Source name, node label, primary key and foreign keys. Column names match the source file headers.
AGENT = Entity("cc_agents", "Agent", (Field("TID"),))
CALL_TYPE = Entity("cc_call_types", "CallType", (Field("CTID"),))
AGENT_EVENT = Entity("cc_agent_events", "AgentEvent", (Field("RKey"),))
RECOVERY = Entity("cc_routes", "Recovery", (Field("RecoveryKey"), Field("CallTypeID")))
CALL = Entity(
    "cc_calls", "Call", (Field("RCalKey"), Field("AgntSkllTrgtID"), Field("CTID"))
)

HANDLED = Relationship(AGENT, CALL, "AgntSkllTrgtID", "HANDLED")

CALL_CENTER = GraphModel(
    entities=(AGENT, CALL_TYPE, AGENT_EVENT, RECOVERY, CALL),
    relationships=(
        HANDLED,
        Relationship(CALL_TYPE, CALL, "CTID", "HAS_CALL_TYPE", from_child=True),
        Relationship(
            CALL_TYPE, RECOVERY, "CallTypeID", "HAS_CALL_TYPE", from_child=True
        ),
    ),
)
