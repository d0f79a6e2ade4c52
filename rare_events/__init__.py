"""Rare-event (imbalanced) binary classification on Spark DataFrames.

The library cleans and profiles labelled tables, splits them by class, fits
features on training rows only, appends isolation-forest anomaly signals,
trains class-weighted linear and tree models and turns scored rows into
evaluation, error-analysis, explanation, tuning and multi-seed report tables.

Subpackages:

* ``sources``    - table schemas, readers and writers (Parquet, CSV, JSON).
* ``functions``  - column expressions (label coercion, seeded hashes, guards).
* ``operators``  - DataFrame -> DataFrame building blocks and fitted models.
* ``plans``      - named jobs that read tables from a folder and compose operators.
* ``streaming``  - Structured Streaming ingestion and scoring.
"""

from rare_events.config import RunConfig

__all__ = ["RunConfig"]
__version__ = "0.1.0"
