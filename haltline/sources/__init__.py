"""Readers of the feed's inputs, always with declared schemas."""

from haltline.sources.tables import Inputs, load_inputs, read_table, register_inputs

__all__ = ["Inputs", "load_inputs", "read_table", "register_inputs"]
