"""Lightweight issue triage models. Each is trained on older issues and scores newer ones."""
