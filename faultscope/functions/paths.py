"""Column expressions for log file paths, as seen by the jobs that wrote the logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workspace subdirectory and file extension for script logs.
LOG_FOLDER = "02_Logs"
LOG_SUFFIX = ".log"


def normalize_slashes(path: Column) -> Column:
    """Replace backslashes with forward slashes."""
    return F.replace(path, F.lit("\\"), F.lit("/"))


def normalize_root_path(root_path: Column) -> Column:
    """Convert a workspace root path to forward slashes and strip trailing slashes."""
    return F.regexp_replace(normalize_slashes(root_path), r"/+\z", "")


def extract_file_name(path: Column) -> Column:
    """Return the path segment after the last slash."""
    return F.substring_index(path, "/", -1)


def is_log_file(path: Column) -> Column:
    """Check whether the file name has a non-empty stem and a lowercase ``.log`` extension."""
    return path.endswith(LOG_SUFFIX) & (extract_file_name(path) != LOG_SUFFIX)


def extract_task_label(path: Column) -> Column:
    """Extract the task label from a script log path: the file name without its ``.log`` suffix."""
    name = extract_file_name(path)
    return F.when(
        name.endswith(LOG_SUFFIX), F.left(name, F.length(name) - len(LOG_SUFFIX))
    ).otherwise(name)


def extract_client_folder(path: Column) -> Column:
    """Extract the client from a path like ``S:/work/CLIENT/...``, or null if the path has too few segments."""
    return F.get(F.split(path, "/"), 2)


def enclosing_workspaces(path: Column) -> Column:
    """Return an array of all workspace roots whose log directory contains the file at any depth.

    This turns a prefix match against workspace roots into an equi-join.
    """
    segments = F.split(path, "/")
    folders = F.slice(segments, 1, F.size(segments) - 1)
    roots = F.transform(
        folders,
        lambda folder, depth: F.when(
            (folder == LOG_FOLDER) & (depth > 0),
            F.call_function("substring_index", path, F.lit("/"), depth),
        ),
    )
    return F.array_compact(roots)
