"""Executor-side helpers that decode a binary file into batches of rows.

Each ``decode(path, wanted, labelled=False)`` yields pandas DataFrames with the columns whose header
satisfies the ``wanted`` predicate. Values are raw codes unless ``labelled`` is set, in which case
value labels are applied where available.
"""

import sys

import pyarrow.fs
from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and path for use in Python workers."""
    if path.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pyarrow.NativeFile:
    fs, fs_path = resolve_file_system(path)
    return fs.open_input_file(fs_path)
