"""Stand-ins for remote storage. They run inside the tasks, on local files, and log what is asked of them."""

import io
import os
import sys
import weakref
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa


def log_number(log, number):
    with open(log, "a") as lines:
        lines.write(f"{number}\n")


def logged_numbers(log):
    return list(map(int, Path(log).read_text().split())) if os.path.exists(log) else []


class _MeteredFile(io.FileIO):
    def __init__(self, path, log):
        super().__init__(path)
        self._log = log

    def read(self, size=-1):
        content = super().read(size)
        log_number(self._log, len(content))
        return content


class MeteredFileSystem:
    """Logs the size of every read."""

    def __init__(self, log):
        self._log = str(log)

    def open_input_file(self, path):
        return pa.PythonFile(_MeteredFile(path, self._log), "r")


class _ListingEntry(dict):
    """An entry of a listing. Unlike a plain dict, it can be watched for how long it is kept."""


class FakeS3Client:
    """Answers S3's ListObjectsV2 for the folders below `root`, and logs how many of its entries are still held."""

    def __init__(self, root, log):
        self._root, self._log, self._given = root, log, []

    def list_objects_v2(
        self, Bucket, Prefix, Delimiter, MaxKeys, StartAfter="", ContinuationToken="0"
    ):
        assert Delimiter == "/" and (Prefix == "" or Prefix.endswith("/"))
        folder = Path(self._root, Bucket, Prefix)
        start = int(ContinuationToken)
        names = sorted(
            ["", *(entry.name + "/" * entry.is_dir() for entry in os.scandir(folder))]
        )
        names = [name for name in names if Prefix + name > StartAfter]
        answer = {
            "IsTruncated": start + MaxKeys < len(names),
            "NextContinuationToken": str(start + MaxKeys),
        }
        for name in names[start : start + MaxKeys]:
            status = (folder / name).stat()
            if name.endswith("/"):
                kind = "CommonPrefixes"
                item = _ListingEntry(Prefix=Prefix + name)
            else:
                changed = datetime.fromtimestamp(status.st_mtime, UTC)
                kind = "Contents"
                item = _ListingEntry(
                    Key=Prefix + name, Size=status.st_size, LastModified=changed
                )
            answer.setdefault(kind, []).append(item)
            self._given.append(weakref.ref(item))
        log_number(self._log, sum(given() is not None for given in self._given))
        return answer


class FakeS3FileSystem:
    """Passes for Arrow's S3, but cannot list. Wherever it is used, it brings a `boto3` with a `BucketClient`."""

    type_name = "s3"

    def __init__(self, root, log):
        self._root, self._log = str(root), str(log)

    @property
    def region(self):
        sys.modules["boto3"] = SimpleNamespace(
            client=lambda *_, **__: FakeS3Client(self._root, self._log)
        )
        return self._root

    def get_file_info(self, paths):
        assert paths == []
        return []
