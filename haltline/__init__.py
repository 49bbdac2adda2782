"""haltline: a Spark-native builder of per-partner transport stop feeds.

The library turns a catalogue of places (``positions``) plus a handful of
small dimension tables into one feed of bus and train stops per partner
integration.  Every step is a lazy DataFrame transformation; the only
Python that runs inside tasks is the exact complete-linkage solver for
bounded proximity components.
"""

from haltline.config import FeedConfig

__all__ = ["FeedConfig"]
