"""Bronze, Silver and Gold layers for a catalogue of pop groups, performers and videos, built on PySpark."""

__version__ = "0.1.0"
