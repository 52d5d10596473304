"""Schema validation reports and strategies for landing nonconforming payloads."""
