"""Readers, writers and the shared work folder."""

from quarry.sources.tables import job_path, read_table, work_dir

__all__ = ["job_path", "read_table", "work_dir"]
