"""Readers for the catalog and activity inputs."""

from tunestar.sources.tables import read_named

__all__ = ["read_named"]
