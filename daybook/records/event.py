"""Schema for product events, which go through the same pipeline layers as issues."""

from daybook.records.schema import Field, Kind, Record

EVENT_TYPES = ("view", "click", "signup", "purchase", "error")

EVENT = Record.of(
    Field("event_id", Kind.LONG),
    Field("ts", Kind.TIMESTAMP),
    Field("user_id", Kind.LONG),
    Field("event_type", allowed=EVENT_TYPES),
    Field("value", Kind.DOUBLE, required=False),
    Field("props", Kind.OBJECT, Record.of(Field("k", Kind.LONG))),
)
