"""Paginated folder listing. A delivery has one file per VM, so a folder may contain many millions of entries.

Mounted folders are listed lazily, by name only. On S3, Arrow can only return a full listing, so pages are requested
through boto3 if it is installed. All other file systems are listed in full through Arrow; HDFS already limits the
number of entries per folder.

S3 serves only a few requests per second to a single reader, but it lists keys in lexicographic order and can start at
any key. Each task therefore reads a limited number of pages and splits the remaining key space into ranges for other
tasks. Parallelism can grow roughly tenfold with each round.
"""

import os
import string
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched, count
from typing import NamedTuple

from pyarrow import fs

# The maximum number of keys S3 returns per response.
PAGE_ENTRIES = 1_000
PAGES_PER_RANGE = 100

_ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
# Name suffix of S3 directory buckets, whose listings are unordered.
_DIRECTORY_BUCKET_SUFFIX = "--x-s3"


class NameRange(NamedTuple):
    """A range of entry names, from `after` (exclusive) to `until` (inclusive). Subfolder names end in a slash."""

    after: str = ""
    until: str | None = None

    def ends_before(self, name: str) -> bool:
        return self.until is not None and self.until < name

    def holds(self, name: str) -> bool:
        return self.after < name and not self.ends_before(name)

    def rest(self, first: str, last: str) -> list["NameRange"]:
        """Split the remainder of this range into disjoint subranges, once `first` through `last` have been listed.

        Split points come from incrementing `last` at the first position where it differs from `first`, then at each
        earlier position: listing 1200 to 1279 gives 128, 129, 13, 14 and so on. Each position also tries the characters
        in the two names' suffixes, which suits hexadecimal names. This heuristic affects only load balancing.
        """
        prefix_length = len(os.path.commonprefix([first, last]))
        suffix_chars = set(first[prefix_length:] + last[prefix_length:]) - {"/"}
        split_points = sorted(
            last[:position] + next_char
            for position, char in enumerate(last[: prefix_length + 1])
            for next_char in suffix_chars.union(
                *(alphabet for alphabet in _ALPHABETS if char in alphabet)
            )
            if next_char > char
        )
        starts = [last, *filter(self.holds, split_points)]
        return [
            NameRange(after, until)
            for after, until in zip(starts, [*starts[1:], self.until])
            if after != until
        ]


class Page(NamedTuple):
    """One page of folder `entries`. On a task's last page, `rest` may contain ranges for other tasks to list."""

    entries: Sequence[fs.FileInfo]
    rest: Sequence[NameRange] = ()


def iter_folder_pages(
    system: fs.FileSystem, folder: str, name_range: NameRange, max_pages: int
) -> Iterator[Page]:
    """Iterate over the direct children of `folder` in pages. Entries of a mounted folder have only their path set.

    `name_range` must cover the whole folder or come from an earlier page's `rest`. Only S3 listings stop after
    `max_pages` and return remaining ranges.
    """
    if system.type_name == "local":
        return _iter_mounted_pages(folder)
    if system.type_name == "s3" and (client := _s3_client(system.region)):
        return iter_s3_pages(client, folder, name_range, max_pages)
    return map(
        Page, batched(system.get_file_info(fs.FileSelector(folder)), PAGE_ENTRIES)
    )


def _iter_mounted_pages(folder: str) -> Iterator[Page]:
    with os.scandir(folder) as entries:
        yield from map(
            Page, batched((fs.FileInfo(entry.path) for entry in entries), PAGE_ENTRIES)
        )


@cache
def _s3_client(region: str):
    try:
        import boto3
    except ImportError:
        return None
    return boto3.client("s3", region_name=region)


def iter_s3_pages(
    client, folder: str, name_range: NameRange, max_pages: int
) -> Iterator[Page]:
    """Yield pages of an S3 listing, requesting each one only after the previous page has been consumed."""
    bucket, _, prefix = f"{folder}/".partition("/")
    request = {
        "Bucket": bucket,
        "Prefix": prefix,
        "Delimiter": "/",
        "MaxKeys": PAGE_ENTRIES,
    }
    first = ""
    if name_range.after:
        request["StartAfter"] = prefix + name_range.after
    for page_number in count(1):
        response = client.list_objects_v2(**request)
        entries = _parse_s3_entries(
            bucket,
            prefix,
            response.pop("CommonPrefixes", []),
            response.pop("Contents", []),
        )
        # An object whose key equals the prefix is a directory marker. Its empty name falls outside every range.
        first = first or min(filter(name_range.holds, entries), default="")
        last = max(entries, default="")
        yield Page([entry for name, entry in entries.items() if name_range.holds(name)])
        if not response["IsTruncated"] or name_range.ends_before(last):
            return
        if (
            page_number >= max_pages
            and name_range.holds(last)
            and not bucket.endswith(_DIRECTORY_BUCKET_SUFFIX)
        ):
            yield Page([], name_range.rest(first, last))
            return
        request["ContinuationToken"] = response["NextContinuationToken"]


def _parse_s3_entries(
    bucket: str, prefix: str, folders: list[dict], objects: list[dict]
) -> dict[str, fs.FileInfo]:
    """Convert the entries of one S3 response to `FileInfo` objects, keyed by name relative to `prefix`."""
    metadata_by_key = {
        item["Prefix"]: {"type": fs.FileType.Directory} for item in folders
    } | {
        item["Key"]: {
            "type": fs.FileType.File,
            "size": item["Size"],
            "mtime": item["LastModified"],
        }
        for item in objects
    }
    return {
        key.removeprefix(prefix): fs.FileInfo(
            f"{bucket}/{key.removesuffix('/')}", **metadata
        )
        for key, metadata in metadata_by_key.items()
    }
