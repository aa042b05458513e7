"""Load, model, audit and analyse film catalogues with Spark."""

__version__ = "0.1.0"
