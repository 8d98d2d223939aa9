"""Where rows come from and go to: CSV exports, landed change files, versioned tables."""

from tidemark.sources.files import read_change_batch, read_change_files, read_snapshot
from tidemark.sources.fs import FileSystem, fresh_dir, work_root
from tidemark.sources.versioned import Commit, CommitConflict, VersionedTable

__all__ = [
    "Commit",
    "CommitConflict",
    "FileSystem",
    "VersionedTable",
    "fresh_dir",
    "read_change_batch",
    "read_change_files",
    "read_snapshot",
    "work_root",
]
