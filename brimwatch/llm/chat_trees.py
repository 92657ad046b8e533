"""Format conversations as prefix trees so that shared leading turns are computed only once.

Conversations with a common prefix (a system prompt, a question with several answers) are merged into a tree of
turns. Each tree is one training sequence that contains each turn once, in depth-first order. Position ids count
along the path from the root, and a turn attends only to its ancestors, so every token has exactly the same
context as in its original conversation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brimwatch.llm.chat_template import ChatTemplate, Turn, parse_turns, unescape
from brimwatch.llm.corpus import join_lookup, spread
from brimwatch.llm.tokenization import SharedEncoder
from brimwatch.operators.running import with_running_aggregates
from brimwatch.session import checkpoint

# Memory overhead per turn, excluding its text.
_TURN_BYTES = 128

_INTERVAL_FIELDS = [("start", pa.int32()), ("stop", pa.int32())]
_NODE_TYPE = pa.struct(
    [
        *_INTERVAL_FIELDS,
        ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
        ("n_conversations", pa.int32()),
        ("conv_ids", pa.list_(pa.int64())),
    ]
)
_TREE_SCHEMA = pa.schema(
    [
        ("tree_id", pa.int64()),
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("nodes", pa.list_(_NODE_TYPE)),
    ]
)
_CONVERSATION_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("tree_id", pa.int64()),
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_text", pa.string()),
    ]
)

EncodedTurns = dict[Turn, tuple[np.ndarray, np.ndarray]]


@dataclass
class _Node:
    turn: Turn
    start: int
    stop: int
    ancestors: list[tuple[int, int]]
    n_conversations: int = 0
    conv_ids: list[int | None] = field(default_factory=list)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token intervals of the ancestors and this node, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.stop)]
        return [*self.ancestors, (self.start, self.stop)]

    def position_ids(self) -> np.ndarray:
        offset = sum(stop - start for start, stop in self.ancestors)
        return np.arange(offset, offset + self.stop - self.start, dtype=np.int32)


def _build_prefix_trees(
    conversations: Iterable[tuple[list[Turn], int | None]],
    encoded: EncodedTurns,
    max_tokens: int,
) -> list[list[_Node]]:
    """Build trees depth first from sorted conversations. Each adds the turns not shared with the previous one."""
    trees: list[list[_Node]] = []
    path: list[_Node] = []
    for turns, conv_id in conversations:
        path = path[: len(commonprefix([[node.turn for node in path], turns]))]
        num_new_tokens = sum(len(encoded[turn][0]) for turn in turns[len(path) :])
        if not path or (
            num_new_tokens and trees[-1][-1].stop + num_new_tokens > max_tokens
        ):
            path = []
            trees.append([])
        tree = trees[-1]
        for turn in turns[len(path) :]:
            start = tree[-1].stop if tree else 0
            tree.append(
                _Node(
                    turn,
                    start,
                    start + len(encoded[turn][0]),
                    path[-1].lineage() if path else [],
                )
            )
            path.append(tree[-1])
        for node in path:
            node.n_conversations += 1
        path[-1].conv_ids.append(conv_id)
    return trees


def _format_group(
    template: ChatTemplate, max_tokens: int, loss_on_end: bool, rows: pa.Table
) -> pa.Table:
    sorted_rows = rows.sort_by(
        [(name, "ascending") for name in ("conv_id", "turn", "role", "text")]
    ).to_pylist()
    conversations = [
        ([Turn(row["role"], row["text"]) for row in conv_rows], conv_id)
        for conv_id, conv_rows in groupby(sorted_rows, lambda row: row["conv_id"])
    ]
    conversations.sort(key=lambda conversation: conversation[0])
    distinct_turns = list({turn for turns, _ in conversations for turn in turns})
    encoded = dict(zip(distinct_turns, template.encode(distinct_turns, loss_on_end)))

    def build_tree_row(tree_index: int, nodes: list[_Node]) -> dict:
        ids, masks = zip(*(encoded[node.turn] for node in nodes))
        return {
            "tree_id": (sorted_rows[0]["group"] << 32) + tree_index,
            "token_ids": np.concatenate(ids),
            "position_ids": np.concatenate([node.position_ids() for node in nodes]),
            "loss_mask": np.concatenate(masks),
            "nodes": list(map(vars, nodes)),
        }

    trees = _build_prefix_trees(conversations, encoded, max_tokens)
    return pa.Table.from_pylist(
        [build_tree_row(index, nodes) for index, nodes in enumerate(trees)],
        _TREE_SCHEMA,
    )


def _plan_groups(turns: DataFrame, group_bytes: int) -> DataFrame:
    """Sort conversations by their turn hashes and partition them into groups of about `group_bytes`.

    Conversations with the same first turn sort next to each other and share a group unless they exceed `group_bytes`.
    """
    hashed_turn = F.struct(
        F.isnull("turn"), "turn", F.xxhash64("role", "text").alias("hash")
    )
    paths = turns.groupBy("conversation").agg(
        F.sort_array(F.collect_list(hashed_turn))["hash"].alias("path"),
        F.sum(F.octet_length("text") + F.octet_length("role") + _TURN_BYTES).alias(
            "bytes"
        ),
    )
    path_sizes = checkpoint(paths).withColumn("end", F.col("bytes"))
    running_totals = with_running_aggregates(
        path_sizes, [], ["path", "conversation"], {"end": F.sum}
    )
    group_expr = f"end div {group_bytes} AS group"
    assignments = checkpoint(
        running_totals.selectExpr(
            "conversation", "path[0] AS opening", "bytes", group_expr
        )
    )
    should_regroup = F.expr(f"min(group) < max(group) AND sum(bytes) <= {group_bytes}")
    prefixes = assignments.groupBy("opening").agg(
        F.when(should_regroup, F.min("group")).alias("home")
    )
    overrides = checkpoint(prefixes.where("home IS NOT NULL"))
    return join_lookup(assignments, overrides, ["opening"], "left").selectExpr(
        "conversation", "coalesce(home, group) AS group"
    )


def format_chat_trees(
    conversations: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 16_384,
    loss_on_end: bool = False,
    group_bytes: int = 1 << 20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as one row per prefix tree.

    Each tree has `tree_id`, `nodes`, and per-token `token_ids`, `position_ids` and `loss_mask`. The mask
    covers assistant text and, with `loss_on_end`, its end tokens. Each node is one turn, spanning the tokens in
    `[start, stop)`. These attend causally to each other, and to all of the intervals in `ancestors`.
    `n_conversations` counts the conversations that include the node; weighting by it restores the unmerged loss.
    `conv_ids` lists those that end at the node. A tree that would exceed `max_tokens` is split, repeating the
    shared turns. Nothing is truncated: a longer conversation gets its own tree, and must fit in one task.

    Each task merges one group of about `group_bytes` of conversations at a time. Group boundaries fall between
    different first turns. A tree is split at a group boundary only if the conversations sharing its first turn
    exceed `group_bytes` in total.

    A null role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered by role and
    text, and null turn numbers sort last. Rows with a null `conv_id` form one conversation. Extra columns are
    ignored. Empty input returns no rows.
    """
    conv_id = F.col("conv_id").cast("long")
    turns = conversations.select(
        F.concat_ws("", conv_id).alias("conversation"),
        conv_id.alias("conv_id"),
        F.col("turn").cast("long"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    shared = SharedEncoder(conversations.sparkSession, tokenizer_path)

    def format_group(rows: pa.Table) -> pa.Table:
        return _format_group(ChatTemplate(shared.get()), max_tokens, loss_on_end, rows)

    grouped = join_lookup(
        turns, _plan_groups(turns, group_bytes), ["conversation"]
    ).drop("conversation")
    return (
        spread(grouped, "group")
        .groupBy("group")
        .applyInArrow(format_group, from_arrow_schema(_TREE_SCHEMA))
    )


def _decode_tree_batches(
    shared: SharedEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        template, conversations = ChatTemplate(shared.get()), []
        for tree_id, token_ids, loss_mask, nodes in zip(*batch.columns):
            ids = token_ids.values.to_numpy()
            mask = loss_mask.values.to_numpy(zero_copy_only=False)
            for node in (node for node in nodes.as_py() if node["conv_ids"]):
                path_idx = np.concatenate(
                    [
                        np.arange(span["start"], span["stop"])
                        for span in (*node["ancestors"], node)
                    ]
                )
                formatted = template.decode(ids[path_idx])
                loss_runs = np.split(
                    ids[path_idx], np.flatnonzero(np.diff(mask[path_idx])) + 1
                )[1::2]
                content = {
                    "tree_id": tree_id.as_py(),
                    "formatted": formatted,
                    "turns": parse_turns(formatted),
                    "loss_text": "".join(
                        unescape(template.decode(run)) for run in loss_runs
                    ),
                }
                conversations += [
                    {"conv_id": conv_id, **content} for conv_id in node["conv_ids"]
                ]
        yield pa.RecordBatch.from_pylist(conversations, _CONVERSATION_SCHEMA)


def decode_chat_trees(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Reconstruct each conversation from the tokens its last turn attends to, for inspecting the model's input.

    Each row has `conv_id`, `tree_id`, the `formatted` text, the `turns` parsed from it, and `loss_text`: the
    unescaped text covered by the loss mask.
    """
    decode_batches = partial(
        _decode_tree_batches, SharedEncoder(trees.sparkSession, tokenizer_path)
    )
    projected = trees.select("tree_id", "token_ids", "loss_mask", "nodes")
    return projected.mapInArrow(decode_batches, from_arrow_schema(_CONVERSATION_SCHEMA))
