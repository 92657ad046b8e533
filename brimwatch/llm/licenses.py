"""Licence scanning for file trees. Files declare their own licences or inherit them from the nearest ancestor."""

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import first_match, is_true
from brimwatch.llm.corpus import join_lookup, add_document_keys, to_utf8_bytes
from brimwatch.llm.license_matching import LicenseScores, TemplateIndex
from brimwatch.llm.license_templates import FULL_TEXT_LENGTHS, TEMPLATES
from brimwatch.operators.skew import fits_broadcast
from brimwatch.session import checkpoint, materialize

# Matches LICENSE, COPYING.LESSER, LICENSE-MIT.txt, MIT-LICENSE and similar, but not license.py.
LICENSE_FILE_PATTERN = r"(?i)^([a-z0-9]+-)?((un)?licen[cs]e|copying)(-[a-z0-9-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib|mit|bsd|apache|gpl))*$"
# Matches LICENSE, LICENCE or COPYING, optionally followed by a dot or hyphen and any suffix.
LICENSE_STEM_PATTERN = r"(?i)^(licen[cs]e|copying)([.-]|\z)"

_SCAN_SCHEMA = "doc_id bigint, path string, is_license_file boolean, own array<string>, similarity double"


class Matcher(Protocol):
    """Interface for detecting the licences in a text."""

    def of_license_file(self, text: str) -> LicenseScores: ...

    def of_other_file(self, text: str) -> LicenseScores: ...


def collect_license_wordings(licenses_df: DataFrame) -> dict[str, tuple[str, str]]:
    """Collect `{license_id: (full_text, notice_text)}` for a matcher. It must be small enough to send to every task."""
    wordings_df = (
        licenses_df.select("license_id", "full_text", "notice_text")
        .filter("license_id IS NOT NULL")
        .fillna("")
    )
    if not fits_broadcast(wordings_df):
        raise ValueError("the known licences are too many to send to every task")
    return {
        name: (full_text, notice)
        for name, full_text, notice in sorted(wordings_df.collect())
    }


def _identify_licenses(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_py().decode(errors="replace") for text in batch["text"])
        file_scores = [
            (
                matcher.of_license_file(text)
                if is_license_file
                else matcher.of_other_file(text)
            )
            for text, is_license_file in zip(
                texts, batch["is_license_file"].to_pylist()
            )
        ]
        min_similarities = [
            min(filter(None, scores.values()), default=None) for scores in file_scores
        ]
        yield (
            batch.drop_columns("text")
            .append_column(
                "own",
                pa.array(
                    [sorted(scores) or None for scores in file_scores],
                    pa.list_(pa.string()),
                ),
            )
            .append_column("similarity", pa.array(min_similarities, pa.float64()))
        )


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Map each `folder` to its nearest `ancestor` (or itself) with licence files, if any, and their licences."""
    exploded_df = files_df.filter("is_license_file").select(
        F.col("folder").alias("ancestor"), F.explode("own").alias("license")
    )
    declared_df = exploded_df.groupBy("ancestor").agg(
        F.sort_array(F.collect_set("license")).alias("inherited")
    )
    folders_df = checkpoint(
        files_df.filter("path IS NOT NULL").select("folder").distinct()
    )
    ancestors_df = (
        folders_df.withColumn("names", F.split("folder", "/"))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("names"))))
        .select(
            "folder",
            "depth",
            F.array_join(F.slice("names", 1, F.col("depth")), "/").alias("ancestor"),
        )
    )
    matched_df = join_lookup(ancestors_df, checkpoint(declared_df), ["ancestor"])
    nearest_aggs = (
        F.max_by(col_name, "depth").alias(col_name)
        for col_name in ("ancestor", "inherited")
    )
    return checkpoint(matched_df.groupBy("folder").agg(*nearest_aggs))


def scan_licenses(
    files_df: DataFrame,
    matcher: Matcher | None = None,
    license_file_pattern: str = LICENSE_FILE_PATTERN,
) -> DataFrame:
    """Detect the licences of each row in `files_df`, which has `doc_id`, `text` and a `/`-separated `path`.

    `matcher` defaults to the TF-IDF index of common public licences, and `license_file_pattern` is a regex for licence
    file names. Each input row produces one row with `doc_id`, `path`, the sorted `licenses` and their `origin`:

    - `license_file`: the file is a licence file. If unrecognised, its licence is `NOASSERTION`, which files below it
      inherit instead of a licence from higher in the tree.
    - `notice`: the file declares licence terms anywhere in its text. It inherits nothing, even if they are unknown.
    - `inherited`: the file gets the licences of all licence files in the nearest ancestor folder that has any.
      `inherited_from` is that folder, or an empty string for the root.
    - `none`: no licence is declared or inherited, and `licenses` is null.

    `similarity` is the lowest match score among the licences the file itself declares.

    Null or empty text declares no licence, and a file without a path inherits none. Empty path segments are
    ignored. Duplicate rows and rows with a null id are reported like any other. Extra columns are ignored.
    Empty input returns no rows. The texts are read once and never shuffled.
    """
    path = F.col("record.path").cast("string")
    is_license_file = is_true(
        F.substring_index(path, "/", -1).rlike(license_file_pattern)
    )
    texts_df = add_document_keys(files_df).select(
        "doc_id",
        path.alias("path"),
        is_license_file.alias("is_license_file"),
        to_utf8_bytes(),
    )
    scan_df = materialize(
        texts_df.mapInArrow(
            partial(
                _identify_licenses,
                matcher or TemplateIndex(TEMPLATES, FULL_TEXT_LENGTHS),
            ),
            _SCAN_SCHEMA,
        )
    )

    # Normalize folders to `./a/b`, so the root is `.` and a file without a path belongs to no folder.
    full_path = F.regexp_replace(F.concat(F.lit("./"), "path"), "/+", "/")
    with_folder_df = scan_df.withColumn(
        "folder", F.coalesce(F.regexp_replace(full_path, r"/[^/]*\z", ""), F.lit(""))
    )
    origins = {
        "license_file": "is_license_file",
        "notice": "own IS NOT NULL",
        "inherited": "inherited IS NOT NULL",
    }
    return join_lookup(
        with_folder_df, _resolve_inherited_licenses(with_folder_df), ["folder"], "left"
    ).select(
        "doc_id",
        "path",
        F.coalesce("own", "inherited").alias("licenses"),
        F.expr("if(own IS NULL, substring(ancestor, 3), NULL) AS inherited_from"),
        first_match(origins, default="none").alias("origin"),
        "similarity",
    )
