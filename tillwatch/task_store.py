"""Filesystem access from Python tasks, for files that Spark's built-in readers and writers can't handle."""

from urllib.parse import urlsplit

from pyarrow import fs

from tillwatch.errors import StorageUnreachableError
from tillwatch.folders import Folder


def get_task_filesystem(folder: Folder) -> tuple[fs.FileSystem, str]:
    """Return a serializable PyArrow filesystem for use in tasks, and the folder's path within it.

    Non-local URIs are opened through Hadoop's native client with the session's Hadoop
    configuration, so that tasks use the same connectors and credentials as Spark. Connectivity
    is checked on the driver, before any task starts.
    """
    uri = folder.uri()
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, authority, path, *_ = urlsplit(uri, allow_fragments=False)
    hadoop_conf = {
        **folder.hadoop_settings(),
        "fs.defaultFS": f"{scheme}://{authority}",
    }
    try:
        filesystem = fs.HadoopFileSystem("default", 0, extra_conf=hadoop_conf)
        filesystem.get_file_info(path)
    except OSError as error:
        raise StorageUnreachableError(uri, error) from error
    return filesystem, path
