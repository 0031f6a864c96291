"""Pluggable embedders and chat models, plus stubs that run without an external service."""
