"""Fixtures shared by the tests."""

from support import odd_dir, sf_dir, spark

__all__ = ["odd_dir", "sf_dir", "spark"]
