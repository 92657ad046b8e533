"""Tests that listing a bucket by key range matches its full key list. All names are synthetic."""

import hashlib
from bisect import bisect_right

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brimwatch.sources.paging import NameRange, iter_s3_pages

NAME_STRATEGY = st.text("0189abzAZ.- é😀", min_size=1, max_size=3)
NAMING_SCHEMES = {
    "counted": "{}.csv".format,
    "padded": "vm-east-{:09d}.csv".format,
    "hashed": lambda index: f"{hashlib.sha256(str(index).encode()).hexdigest()}.csv",
}


class SortedBucket:
    """Fake S3 client that lists one prefix in small pages. Like some stores, it repeats a `StartAfter` subfolder."""

    def __init__(self, names, page_size):
        self._names = sorted(names)
        self._page_entries = page_size

    def list_objects_v2(self, Prefix, StartAfter="", ContinuationToken=None, **_):
        start_after_name = StartAfter.removeprefix(Prefix)
        start = ContinuationToken or bisect_right(
            self._names, start_after_name
        ) - start_after_name.endswith("/")
        stop = start + self._page_entries
        keys = [Prefix + name for name in self._names[start:stop]]
        return {
            "IsTruncated": stop < len(self._names),
            "NextContinuationToken": stop,
            "CommonPrefixes": [{"Prefix": key} for key in keys if key.endswith("/")],
            "Contents": [
                {"Key": key, "Size": 0, "LastModified": None}
                for key in keys
                if not key.endswith("/")
            ],
        }


def list_in_rounds(client, max_pages, folder="bucket/raw"):
    """List `folder` until no ranges remain and return the names grouped by round, then by range."""
    rounds, ranges = [], [NameRange()]
    while ranges:
        pages_per_range = [
            list(iter_s3_pages(client, folder, name_range, max_pages))
            for name_range in ranges
        ]
        rounds.append(
            [
                [entry.base_name for page in pages for entry in page.entries]
                for pages in pages_per_range
            ]
        )
        ranges = [
            name_range for pages in pages_per_range for name_range in pages[-1].rest
        ]
    return rounds


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.tuples(NAME_STRATEGY, st.booleans())),
    st.integers(1, 3),
    st.integers(1, 3),
)
def test_every_entry_is_listed_exactly_once(entries, page_size, max_pages):
    client = SortedBucket(
        (name + "/" * is_folder for name, is_folder in entries), page_size
    )
    actual = [
        name
        for ranges in list_in_rounds(client, max_pages)
        for names in ranges
        for name in names
    ]
    assert sorted(actual) == sorted(name for name, _ in entries)


@pytest.mark.parametrize("scheme", NAMING_SCHEMES)
def test_large_folder_is_listed_in_few_rounds(scheme):
    rounds = list_in_rounds(
        SortedBucket(map(NAMING_SCHEMES[scheme], range(100_000)), 10), max_pages=10
    )
    range_sizes = [len(names) for ranges in rounds for names in ranges]
    assert sum(range_sizes) == 100_000 and max(range_sizes) == 100
    assert len(rounds) <= 8


def test_unordered_directory_bucket_is_not_split_into_ranges():
    names = list("abcdefg")
    assert list_in_rounds(SortedBucket(names, 2), 1, "fast--zone--x-s3/raw") == [
        [names]
    ]
