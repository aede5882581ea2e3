"""Commit protocol that gives every write its own numbered subdirectory.

A write is committed once Spark creates its ``_SUCCESS`` marker. An interrupted job leaves a
subdirectory without the marker, which readers skip and later jobs never reuse. There is no other
coordination: the protocol assumes one writer per output directory at a time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stallwise.errors import InputError
from stallwise.workspace import glob_paths

# Some clusters disable the _SUCCESS marker globally; this write option re-enables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def require_target(path: str | None) -> str:
    """Return the path without trailing slashes; raise ``InputError`` if it is missing or blank."""
    if not path or not str(path).strip():
        raise InputError("no target given")
    return str(path).rstrip("/")


def list_completed_commits(spark: SparkSession, root: str) -> list[str]:
    """List the directories of all completed commits, oldest first."""
    markers = glob_paths(spark, f"{root}/commit=*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def next_commit_folder(spark: SparkSession, root: str) -> str:
    """Return the directory path for the next commit."""
    root = require_target(root)
    commit_paths = glob_paths(spark, f"{root}/commit=*")
    commit_number = int(commit_paths[-1].rpartition("=")[2]) + 1 if commit_paths else 1
    return f"{root}/commit={commit_number:010d}"
