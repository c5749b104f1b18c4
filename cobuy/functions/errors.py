"""Errors raised when input or parameters cannot be used."""

from __future__ import annotations


class DatasetError(ValueError):
    """Line items are missing, empty, short of a column or all invalid."""


class ThresholdError(ValueError):
    """A mining threshold lies outside its valid range."""


class MissingResultError(FileNotFoundError):
    """A saved result that a job needs is missing or empty."""


def check_thresholds(min_support: float, min_confidence: float) -> None:
    """Reject thresholds outside (0, 1] for support and [0, 1] for confidence."""
    if not isinstance(min_support, (int, float)) or not (0.0 < float(min_support) <= 1.0):
        raise ThresholdError(f"min_support must lie in (0, 1], got {min_support!r}")
    if not isinstance(min_confidence, (int, float)) or not (0.0 <= float(min_confidence) <= 1.0):
        raise ThresholdError(f"min_confidence must lie in [0, 1], got {min_confidence!r}")
