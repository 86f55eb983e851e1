"""PySpark completeness analytics for a multi-stage data pipeline.

Tracks which completed participant assessments reached each stage and diagnoses why the others are missing.
"""

__version__ = "0.1.0"
