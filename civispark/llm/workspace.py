"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from civispark.session import new_work_dir, stored

__all__ = ["new_work_dir", "stored"]
