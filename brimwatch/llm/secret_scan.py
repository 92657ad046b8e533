"""Scan for credentials and use corpus-wide ownership counts to identify those likely to be real.

A pattern cannot distinguish a leaked key from the sample key in a popular tutorial. Ownership can: a sample appears in
the repositories of many owners, while a real key has one owner. Each candidate is hashed map-side, distinct
repositories and owners are counted per hash, and the counts are joined back to each occurrence. The scan never shuffles
or persists document text or plaintext secrets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brimwatch.functions.columns import first_match
from brimwatch.llm.corpus import (
    KEY,
    join_lookup,
    add_document_keys,
    merge,
    to_utf8_bytes,
)
from brimwatch.llm.secret_patterns import OPAQUE, find_matches, find_values, looks_live
from brimwatch.session import materialize

LIVE_VERDICTS = ("owner_specific", "shared")
VERDICTS = ("example", "placeholder", *LIVE_VERDICTS)

_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "match_start": pa.int32(),
        "digest": pa.binary(),
        "looks_live": pa.bool_(),
    }
)
_CANDIDATE_ARRAY_TYPE = "array<struct<kind: string, start: int, stop: int, match_start: int, digest: binary, looks_live: boolean>>"
_OWNERSHIP_COLUMNS = ("owner", "repository")


@dataclass(frozen=True)
class OwnershipRule:
    """Thresholds for classifying a value as a widely copied example. Both must be met.

    Attributes:
        min_owners: minimum number of distinct owners that have the value.
        min_repositories: minimum number of distinct repositories that contain the value.
        key: key used to hash the candidates. Keeping it private prevents a weak password from being brute-forced
            from its fingerprint.
    """

    min_owners: int = 5
    min_repositories: int = 8
    key: bytes = b""

    def __post_init__(self) -> None:
        if self.min_owners < 2 or len(self.key) > blake2b.MAX_KEY_SIZE:
            raise ValueError(
                f"min_owners must be at least 2, and key at most {blake2b.MAX_KEY_SIZE} bytes"
            )

    def verdict(self) -> Column:
        conditions = {
            "example": f"n_owners >= {self.min_owners} AND n_repositories >= {self.min_repositories}",
            "placeholder": "NOT looks_live",
            "owner_specific": "n_owners = 1",
        }
        return first_match(conditions, default="shared")


def _scan_batches(
    key: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_text(text: str) -> Iterator[tuple]:
        for match_start, candidate in find_matches(text):
            value = text[candidate.start : candidate.stop]
            yield *candidate, match_start, blake2b(
                value.encode(), digest_size=16, key=key
            ).digest(), looks_live(value)

    for batch in batches:
        matches = [
            list(scan_text((text.as_py() or b"").decode(errors="replace")))
            for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "candidates", pa.array(matches, pa.list_(_CANDIDATE_TYPE))
        )


def _aggregate_ownership(occurrences_df: DataFrame) -> DataFrame:
    """Compute `count`, `n_repositories` and `n_owners` per `digest`, with partial aggregation before each shuffle."""
    repos_df = occurrences_df.groupBy("digest", "owner", "repository").count()
    owners_df = repos_df.groupBy("digest", "owner").agg(
        F.sum("count").alias("count"), F.count("*").alias("holders")
    )
    return owners_df.groupBy("digest").agg(
        F.sum("count").alias("count"),
        F.sum("holders").alias("n_repositories"),
        F.count("*").alias("n_owners"),
    )


def _hash_ownership_columns(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and a hash of each of `columns`, aliased to the `_OWNERSHIP_COLUMNS`."""
    hashes = (
        F.xxhash64(column).alias(name)
        for name, column in zip(_OWNERSHIP_COLUMNS, columns)
    )
    return docs.select(F.col("doc_id").cast("long"), *hashes, "text")


def _classify_secrets(
    docs: DataFrame, id_cols: Sequence[str], rule: OwnershipRule
) -> DataFrame:
    """Return the integer columns `id_cols` and the classified `secrets` for each row of `docs`."""
    texts_df = docs.select(*id_cols, *_OWNERSHIP_COLUMNS, to_utf8_bytes())
    fields_ddl = "".join(f"{name} bigint, " for name in (*id_cols, *_OWNERSHIP_COLUMNS))
    matches_df = texts_df.mapInArrow(
        partial(_scan_batches, rule.key),
        f"{fields_ddl}candidates {_CANDIDATE_ARRAY_TYPE}",
    )
    # Row ids only need to be unique, and materializing the rows keeps them stable.
    scanned_df = materialize(
        matches_df.withColumn("row", F.monotonically_increasing_id())
    )
    occurrences_df = scanned_df.select(
        "*", F.posexplode("candidates").alias("place", "candidate")
    ).select("row", *id_cols, "place", *_OWNERSHIP_COLUMNS, "candidate.*")
    counts_df = materialize(_aggregate_ownership(occurrences_df))

    verdicts_df = merge(
        occurrences_df.drop(*_OWNERSHIP_COLUMNS), counts_df, ["digest"], sizes=counts_df
    ).withColumns(
        {
            "fingerprint": F.lower(F.hex("digest")),
            "verdict": rule.verdict(),
        }
    )
    secret = F.struct(
        "kind",
        "start",
        "stop",
        "fingerprint",
        "n_owners",
        "n_repositories",
        "verdict",
        "match_start",
    )
    is_reported = (F.col("kind") != OPAQUE) | (F.col("verdict") == "owner_specific")
    sorted_secrets = F.sort_array(
        F.collect_list(F.when(is_reported, F.struct("place", secret.alias("secret"))))
    )
    secrets_df = (
        verdicts_df.groupBy("row", *id_cols)
        .agg(sorted_secrets["secret"].alias("secrets"))
        .drop("row")
    )
    return secrets_df.unionByName(
        scanned_df.filter("size(candidates) = 0").selectExpr(
            *id_cols, "array() AS secrets"
        )
    )


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    rule: OwnershipRule = OwnershipRule(),
) -> DataFrame:
    """Return `doc_id` and `secrets` for each row of `docs`, with the secrets ordered by start and then kind.

    `owner` and `repository` are columns of `docs`, or expressions over them. Each secret has its `kind`, its `start`
    and `stop` offsets in code points, a `fingerprint` of its value, the `n_owners` and `n_repositories` counts for that
    value across all kinds, and a `verdict`:

    - `example`: widely copied, as defined by `rule`.
    - `placeholder`: rare, but does not look like a live credential.
    - `owner_specific`: looks live and has a single owner, in any number of repositories.
    - `shared`: looks live and has a few owners, for example when a leaked secret has been copied.

    `start` and `stop` span only the value. The full match runs from `match_start` to `stop`; for an assignment, it
    begins at the credential keyword.

    Every pattern match is reported, regardless of its verdict. An `opaque` token matches no known pattern, so it is
    reported only if it is owner-specific.

    A null or empty text has no secrets, and long texts are not truncated. Null owners count as one owner, and an
    owner's null repositories count as one repository, so missing values never make a secret look harmless. Duplicate
    rows and rows with a null id are reported like any other row, but do not inflate the owner count. Extra columns are
    ignored. Empty input returns no rows.
    """
    return _classify_secrets(
        _hash_ownership_columns(docs, owner, repository), ["doc_id"], rule
    )


def _mask_spans(content: bytes, spans: Sequence[Sequence[int]], marker: str) -> str:
    """Replace `spans` and other occurrences of their values with `marker`. Overlapping spans share one marker."""
    text = content.decode(errors="replace")
    segments = []
    position = 0
    occurrences = find_values(text, {text[start:stop] for start, stop in spans})
    for start, stop in sorted({*map(tuple, spans), *occurrences}):
        if start >= position:
            segments.append(text[position:start])
        position = max(position, stop)
    return marker.join([*segments, text[position:]])


def mask_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    rule: OwnershipRule = OwnershipRule(),
    verdicts: Sequence[str] = LIVE_VERDICTS,
    marker: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret whose verdict is in `verdicts` with `marker`, preserving all rows and columns.

    By default, examples and placeholders are not masked, so tutorials stay intact. Secrets are detected and classified
    as in `scan_secrets`; overlapping secrets share one marker. A value reported in a text is also masked wherever else
    it appears in that text without a credential keyword, such as in a connection URL, unless it is part of a longer
    word. Other texts are not searched for it.

    Texts with no matching secrets, including null or empty ones, are unchanged. Long texts are not truncated. Duplicate
    rows and rows with a null id are masked like any other row. Empty input returns no rows.
    """
    if unknown := set(verdicts) - set(VERDICTS):
        raise ValueError(f"{sorted(unknown)} are not among the verdicts {VERDICTS}")

    @F.arrow_udf("binary")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                spans and _mask_spans(text, spans, marker).encode()
                for text, spans in pairs
            ],
            pa.binary(),
        )

    secrets_df = _classify_secrets(
        add_document_keys(_hash_ownership_columns(docs, owner, repository)).select(
            *KEY, "record.*"
        ),
        KEY,
        rule,
    )
    secrets_to_mask = F.filter("secrets", lambda s: s.verdict.isin(*verdicts))
    spans_df = secrets_df.select(
        *KEY,
        F.transform(secrets_to_mask, lambda s: F.array(s.start, s.stop)).alias("spans"),
    )
    # A value has the same verdict for every owner, so rows with the same text have the same spans.
    joined_df = join_lookup(
        add_document_keys(docs),
        materialize(spans_df.filter("size(spans) > 0").distinct()),
        KEY,
        "left",
    )
    masked_text = mask(
        F.when(F.isnotnull("spans"), F.col("text").cast("binary")), "spans"
    ).cast("string")
    masked_record = F.col("record").withField(
        "text", F.coalesce(masked_text, "record.text")
    )
    return joined_df.select(masked_record.alias("row")).select("row.*")
