"""Jobs that run the corpus operators with production settings on the tables in a data directory.

Tables are stored as `<name>.parquet`; jobs read `documents` unless stated otherwise. Jobs that write files
put them under `output_dir`, which defaults to a path in the shared directory. They return the data read back
from those files, with large payloads replaced by checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brimwatch.functions.columns import prevent_pushdown
from brimwatch.llm import (
    chat_trees,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    substring_dedup,
    token_store,
    whitening,
)
from brimwatch.llm.corpus import read_table
from brimwatch.llm.license_matching import TemplateIndex
from brimwatch.llm.license_wording import WordingIndex
from brimwatch.llm.minhash import MinHashScheme
from brimwatch.llm.secret_patterns import PATTERNS
from brimwatch.llm.tokenization import resolve_tokenizer_path
from brimwatch.session import new_output_path, materialize

SHARDS = 16
END_OF_DOCUMENT = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
NEAR_DUPLICATES = MinHashScheme(min_percent=85)
MIN_QUALITY_SCORE = 0.3
EMBEDDING_STEPS = 256
WHITENED_COMPONENTS = 4


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 16 shards in random order and return each document's shard and slot.

    `size` is the text length in bytes plus one for a separator. `law` is the balancing strategy: shards are balanced
    by row count. Assignments are not stable when the shard count changes, so `grown_shard` is null.
    """
    sharded_df = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    )
    text_bytes = F.coalesce(F.col("record.text"), F.lit("")).cast("binary")
    return sharding.write_shards(
        sharded_df, f"{output_dir or new_output_path(spark)}/shards"
    ).select(
        "record.doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_training_sequences(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs_df` into the `sequences` and `steps` tables and return each piece with its position in both.

    Token ids stay in `sequences`; only the piece metadata is joined to the steps, which keeps the join narrow.
    """
    base_dir = output_dir or new_output_path(docs_df.sparkSession)
    packed_df = packing.pack_sequences(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    sequences_df = materialize(packed_df, f"{base_dir}/sequences")
    steps_df = materialize(packing.balance_steps(sequences_df), f"{base_dir}/steps")
    pieces_df = (
        packing.explode_pieces(sequences_df)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )
    document_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    training_cols = ["sequence_id", "offset", "tier", "step", "rank", "step_order"]
    return pieces_df.join(steps_df.hint("merge"), "sequence_id").select(
        *document_cols, *training_cols
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into 512-, 1024- and 2048-token sequences and balanced steps; return one row per piece."""
    docs_df = read_table(spark, data_dir, "documents")
    return write_training_sequences(docs_df, output_dir, tokenizer_dir)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (five-word shingle similarity >= 85%) and flag the first of each group as `kept`."""
    groups_df = near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )
    return groups_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the `labels` table and score every document.

    A fifth of the ids are flagged `held_out` and excluded from training, so they can be used for evaluation.
    """
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = quality_classifier.train_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores_df = quality_classifier.score_quality(docs_df, model)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def write_chat_trees(
    conversations_df: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Format `conversations_df` into the `chat_trees` table and return a summary of each decoded conversation."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    path = f"{output_dir or new_output_path(conversations_df.sparkSession)}/chat_trees"
    trees_df = materialize(
        chat_trees.format_chat_trees(conversations_df, tokenizer_path), path
    )
    transcript = F.array_join(
        F.transform(
            "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
        ),
        "",
    )
    return chat_trees.decode_chat_trees(trees_df, tokenizer_path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "tree_id",
    )


def formatted_chats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Format the `conversations` table as prefix trees and return one row per conversation."""
    return write_chat_trees(
        read_table(spark, data_dir, "conversations"), output_dir, tokenizer_dir
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect declared or inherited licences for `source_files` by TF-IDF cosine similarity to `known_licenses`."""
    index = TemplateIndex(
        licenses.collect_license_wordings(read_table(spark, data_dir, "known_licenses"))
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "source_files"), index)


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `file_licenses`, but match on exact wording and return licences as a comma-separated string.

    Notices must match word for word. Licence files need at least 80% Jaccard similarity on three-word shingles.
    """
    index = WordingIndex(
        licenses.collect_license_wordings(read_table(spark, data_dir, "known_licenses"))
    )
    scan_df = licenses.scan_licenses(
        read_table(spark, data_dir, "source_files"),
        index,
        licenses.LICENSE_STEM_PATTERN,
    )
    return scan_df.select(
        "doc_id",
        "path",
        F.array_join("licenses", ", ").alias("licenses"),
        "inherited_from",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination per document: the words covered by benchmark 10-grams and the items matched."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    verdicts_df, _ = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents")
    )
    return verdicts_df


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as wavelet-matrix shards and return a summary of each decoded document."""
    store = token_store.write_token_store(
        read_table(spark, data_dir, "documents"),
        f"{output_dir or new_output_path(spark)}/tokens",
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document; return the texts and removed spans."""
    return substring_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts from `removed_passages` with original and removed word counts. Empty texts are retained."""
    return removed_passages(spark, data_dir).select(
        "doc_id", "text", "word_count", "removed_words"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate potential credentials in each document and report which are widely copied or likely live.

    `source` is used as the owner, and each document is treated as its own repository. `spans` lists the full match
    of every entry in `secrets` as `kind:start:stop`, so an assignment's span starts at the variable name.
    `base_sha256` hashes only the pattern-matched spans, so it depends on the text alone and is stable as the corpus
    grows.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret.kind, secret.match_start, secret.stop
            ),
        )
        return F.array_join(spans, ",")

    scan_df = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    )
    return scan_df.select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_secrets("kind", *PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_secrets("verdict", *secret_scan.LIVE_VERDICTS))
        .cast("long")
        .alias("n_live"),
        F.size(filter_secrets("verdict", "example")).cast("long").alias("n_examples"),
        "secrets",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the valid vectors in `embeddings` to four components and return one row per vector and component.

    Values are first quantized by flooring to steps of 1/256. The model is fitted on the `n` distinct quantized vectors.
    `deviation` is the squared distance from their mean, scaled by n^2 to make it an integer; it is null on 64-bit
    overflow. `explained` is the component's explained variance ratio.
    """
    embedding = whitening.as_doubles("embedding")
    quantized = F.transform(embedding, lambda x: F.floor(x * EMBEDDING_STEPS))
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector(embedding)
    )
    quantized_df = valid_df.select("vec_id", prevent_pushdown(quantized).alias("steps"))
    model = whitening.fit_whitening(quantized_df, "steps", WHITENED_COMPONENTS)

    count = F.lit(model.count).cast("long")
    sums = F.lit(model.sums.tolist()).try_cast("array<long>")
    centered = F.zip_with(
        "steps", sums, lambda x, total: F.try_subtract(F.try_multiply(count, x), total)
    )
    deviation = F.aggregate(
        centered,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    ratios = F.lit(
        [variance / model.total_variance for variance in model.variances.tolist()]
    ).cast("array<double>")
    projected_df = quantized_df.select(
        "vec_id", deviation.alias("deviation"), model.apply("steps").alias("vector")
    )
    return projected_df.select(
        "*", F.posexplode("vector").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(ratios, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def summarize_periodic_runs(docs_df: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and hashes of its runs and remaining words.

    Ties for the longest run go to the first. `exponent_milli` is the number of times its period repeats, times 1000.
    """
    longest_run = F.expr(
        "try_element_at(runs, int(nullif(array_position(runs.length, array_max(runs.length)), 0)))"
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return (
        periodic_runs.find_periodic_runs(docs_df)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period AS exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias(
                "collapsed_sha256"
            ),
            "n_words",
            "n_dropped",
        )
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs (consecutive repetitions) that span 12 or more words."""
    return summarize_periodic_runs(read_table(spark, data_dir, "documents"))
