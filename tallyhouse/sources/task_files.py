"""Stream-based file I/O for Spark tasks, via PyArrow's local, HDFS, S3, GCS or Azure filesystems."""

import hashlib
import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20


class TaskFolder:
    """Executor-side access to the files under ``uri``, addressed by relative path."""

    def __init__(self, uri: str):
        self.uri = uri

    def listing(self, subfolder: str) -> Iterator[dict]:
        """Yield the ``path``, ``size`` and ``modified`` time of each file visible to Spark."""
        fs, base_path = self._location
        for file_info in fs.get_file_info(
            FileSelector(posixpath.join(base_path, subfolder), True, True)
        ):
            path = posixpath.relpath(file_info.path, base_path)
            is_hidden = (
                "/." in f"/{path}" or "/_" in f"/{path}" or path.endswith("._COPYING_")
            )
            if file_info.is_file and not is_hidden:
                yield {
                    "path": path,
                    "size": file_info.size,
                    "modified": file_info.mtime,
                }

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        fs, base_path = self._location
        return fs.open_input_file(posixpath.join(base_path, path))

    def read(self, path: str, start: int, stop: int) -> bytes:
        with self.open(path) as file:
            return file.read_at(stop - start, start)

    def sha256(self, path: str) -> str:
        with self.open(path) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a hidden temporary file for writing and rename it to ``path`` on success."""
        fs, base_path = self._location
        target_path = posixpath.join(base_path, path)
        fs.create_dir(posixpath.dirname(target_path))
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}.open"
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            yield stream
        fs.move(temp_path, target_path)

    def copy(self, path: str, target_folder: "TaskFolder", target_path: str) -> None:
        with self.open(path) as source, target_folder.create(target_path) as target:
            shutil.copyfileobj(source, target, BUFFER_BYTES)

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)
