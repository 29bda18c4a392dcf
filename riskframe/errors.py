"""Exceptions with actionable, user-facing messages."""


class RiskframeError(Exception):
    """Base class for all riskframe exceptions."""


class InputError(RiskframeError):
    """An input is missing, lacks a required column or contains an invalid value."""


class OutputError(RiskframeError):
    """An output or scratch location cannot be used safely."""


class FitError(RiskframeError):
    """The requested encoding or model cannot be fitted to the data."""
