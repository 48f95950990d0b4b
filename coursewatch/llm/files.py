"""Direct binary file I/O from Spark tasks, on any file system that PyArrow supports."""

import hashlib
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

_MAX_TASKS = 100_000


def _resolve_path(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path, in which characters such as spaces are unescaped."""
    scheme, separator, rest = folder.partition(":/")
    return FileSystem.from_uri(scheme + separator + quote(rest, safe="/:@"))


def write_file(folder: str, name: str, content: bytes | pa.Buffer) -> None:
    """Write a file atomically by moving a temporary file into place."""
    file_system, path = _resolve_path(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{path}/{name}")


def write_content_addressed_file(
    folder: str, stem: str, suffix: str, content: bytes | pa.Buffer
) -> str:
    """Write a file whose name includes a hash of its content, and return that name.

    This ensures a retried task never overwrites an already reported file with different content.
    """
    name = f"{stem}-{hashlib.sha256(content).hexdigest()[:16]}{suffix}"
    write_file(folder, name, content)
    return name


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access. Local or mounted files are memory-mapped."""
    file_system, path = _resolve_path(folder)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    return file_system.open_input_file(f"{path}/{name}")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing across tasks; Spark would put such a small table in one task."""
    return files.repartition(min(max(files.count(), 1), _MAX_TASKS))
