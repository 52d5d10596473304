"""Snapshot change detection and retention."""
