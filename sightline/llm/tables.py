"""Intermediate tables in the cluster's shared folder."""

from sightline.sources.tables import stored

__all__ = ["stored"]
