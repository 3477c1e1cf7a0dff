"""tracklab: PySpark operators for ingesting, profiling, deduplicating and merging music-track lists."""

__version__ = "0.1.0"
