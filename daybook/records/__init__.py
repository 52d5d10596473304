"""Record schemas: the single source of truth for each layer's columns and validation rules."""

from daybook.records.event import EVENT
from daybook.records.issue import ISSUE, STATES
from daybook.records.schema import DAY, LOADED_AT, Field, Kind, Record

__all__ = ["DAY", "EVENT", "ISSUE", "LOADED_AT", "STATES", "Field", "Kind", "Record"]
