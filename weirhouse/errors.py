"""Exceptions that callers are expected to handle."""

from __future__ import annotations


class AccessDenied(ValueError):
    """The caller failed an access check.

    ``gate`` identifies the check (``group``, ``schema`` or ``environment``), ``subject``
    names the requested resource, and ``reason`` explains why access was denied.
    """

    def __init__(self, gate: str, subject: str | None, reason: str):
        super().__init__(f"Access to {gate} {subject} is refused: {reason}")
        self.gate = gate
        self.subject = subject
        self.reason = reason


class TableExists(ValueError):
    """The target table already exists and the save mode is ``error``."""


class TableNotFound(LookupError):
    """No committed table exists with the requested name."""


class ValueDoesNotFit(ValueError):
    """A value exceeds its column's length or range, so the write was not committed."""


class WriteConflict(RuntimeError):
    """A load was not committed because the table or the loaded rows changed concurrently."""
