"""Fixtures shared by all tests."""

from tests.fixtures import data_dir, data_root, lake, odd_dir, sample_dir, spark, store

__all__ = ["data_dir", "data_root", "lake", "odd_dir", "sample_dir", "spark", "store"]
