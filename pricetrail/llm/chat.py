"""Convert conversations to training text: repair roles at minimum cost, then render with a chat template.

A task processes at most ``part_turns`` turns of a conversation at a time. Longer conversations are split into parts,
but the repair is still globally optimal: each part computes its transition costs between all automaton states, the
minimum-cost path through those small tables determines the state at each boundary, and the parts are then rendered in
parallel. The tables are combined by tree reduction, so the number of tables per task is also bounded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    trim,
    try_element_at,
    xxhash64,
)

from pricetrail.llm.batches import limit_arrow_batches, map_rows
from pricetrail.llm.role_repair import (
    FINAL_STATE,
    ROLES,
    START,
    STATES,
    RepairCosts,
    find_min_cost_paths,
    get_closing_roles,
)
from pricetrail.operators.joins import lookup_join
from pricetrail.sources.workspace import materialize, materialize_with_metrics

# Alternative role names used in chat logs. Resolving an alias does not count as an edit.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}

_TURN_ORDER_COLUMNS = ["unnumbered", "turn", "rank", "text_hash"]
_PART_KEY = ["conversation", "part"]
_TRANSITION_COSTS_SCHEMA = "array<struct<entry string, exit string, cost long>>"
_BOUNDARY_STATES_SCHEMA = "struct<entry string, exit string>"
_RENDERED_SCHEMA = """struct<
    text string, messages array<struct<role string, start int, end int, turns int, trained boolean>>,
    n_turns int, n_merged int, n_inserted int, n_relabelled int, repair_cost long>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template for messages of the form ``<opening><role>\\n<content><closing>\\n``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def defused(self, text: str) -> str:
        """Escape delimiter tokens by inserting a space, so a turn cannot inject a message boundary."""
        for delimiter in filter(None, (self.opening, self.closing)):
            text = text.replace(delimiter, f"{delimiter[0]} {delimiter[1:]}")
        return text


def _resolve_boundary_states(states: dict | None) -> tuple[str, str | None]:
    """Return the entry and exit states. If none are given, assume a full conversation, which may end in any state."""
    return (states["entry"], states["exit"]) if states else (START, None)


def _render_part(
    turns: list[dict], states: dict | None, costs: RepairCosts, template: ChatTemplate
) -> tuple:
    """Repair and render one part. Only the final part, which has no exit state, closes its last message."""
    entry_state, exit_state = _resolve_boundary_states(states)
    paths = costs.repairs([turn["role"] for turn in turns], entry_state)
    edits = paths[exit_state or costs.best_exit(paths)][1]
    messages = [(entry_state, [])]
    for turn, edit in zip(turns, edits, strict=True):
        if not edit.merged:
            messages += [(role, []) for role in (*edit.inserted, edit.role)]
        messages[-1][1].append(turn["text"])
    messages += (
        [] if exit_state else [(role, []) for role in get_closing_roles(edits[-1].role)]
    )

    fragments = []
    spans = []
    offset = 0
    closing = f"{template.closing}\n"
    for index, (role, texts) in enumerate(messages):
        if index:
            prefix = f"{closing * (messages[index - 1][0] != START)}{template.opening}{role}\n"
        elif texts:
            prefix = template.between_merged
        else:
            continue
        content = template.defused(template.between_merged.join(texts))
        start = offset + len(prefix)
        offset = offset + len(prefix) + len(content)
        spans.append(
            (role, start, offset, len(texts), role == FINAL_STATE and any(texts))
        )
        fragments += [prefix, content]

    n_merged = sum(edit.merged for edit in edits)
    n_inserted = sum(not texts for _, texts in messages[1:])
    n_relabelled = sum(
        edit.role != turn["role"] for turn, edit in zip(turns, edits, strict=True)
    )
    text = "".join(fragments) + ("" if exit_state else closing)
    return (
        text,
        spans,
        len(turns),
        n_merged,
        n_inserted,
        n_relabelled,
        costs.of(n_merged, n_inserted, n_relabelled),
    )


def _compute_transition_costs(
    roles: list[str | None], costs: RepairCosts
) -> list[tuple]:
    return [
        (entry_state, exit_state, cost)
        for entry_state in STATES
        for exit_state, (cost, _) in costs.repairs(roles, entry_state).items()
    ]


def _find_chain_paths(
    chain: list[list[dict]], entry_state: str
) -> dict[str, tuple[int, list[str]]]:
    """Map each exit state of a chain of cost tables to its minimum cost and the entry state of each table."""
    steps = [{state: [] for state in STATES} for _ in chain]
    for transitions_by_state, cost_table in zip(steps, chain, strict=True):
        for transition in cost_table:
            transitions_by_state[transition["entry"]].append(
                (transition["exit"], transition["cost"], transition["entry"])
            )
    return find_min_cost_paths(entry_state, steps)


def _chain_costs(chain: list[list[dict]]) -> list[tuple]:
    return [
        (entry_state, exit_state, cost)
        for entry_state in STATES
        for exit_state, (cost, _) in _find_chain_paths(chain, entry_state).items()
    ]


def _assign_boundary_states(
    chain: list[list[dict]], states: dict | None, costs: RepairCosts
) -> list[tuple]:
    entry_state, exit_state = _resolve_boundary_states(states)
    paths = _find_chain_paths(chain, entry_state)
    entry_states = paths[exit_state or costs.best_exit(paths)][1]
    return list(zip(entry_states, [*entry_states[1:], exit_state], strict=True))


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    canonical_roles = {role: role for role in ROLES} | ROLE_ALIASES
    role_map = map_from_arrays(
        lit(list(canonical_roles)), lit(list(canonical_roles.values()))
    )
    role = try_element_at(role_map, lower(trim("role")))
    text = coalesce("text", lit(""))
    return turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        array_position(lit(list(ROLES)), role).alias("rank"),
        xxhash64(text).alias("text_hash"),
        role.alias("role"),
        text.alias("text"),
    )


def _with_part_numbers(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign part numbers to long conversations. Range partitioning avoids sorting a whole conversation in one task."""
    sorted_df = (
        turns_df.distinct()
        .repartitionByRange("conversation", *_TURN_ORDER_COLUMNS)
        .sortWithinPartitions("conversation", *_TURN_ORDER_COLUMNS)
    )
    position_cols = {
        "range": spark_partition_id(),
        "row": monotonically_increasing_id(),
    }
    sorted_df = materialize(sorted_df.withColumns(position_cols))
    range_stats_df = sorted_df.groupBy("conversation", "range").agg(
        count("*").alias("turns"), F.min("row").alias("first")
    )
    preceding_turns = F.sum("turns").over(
        Window.partitionBy("conversation").orderBy("range")
    ) - col("turns")
    offsets_df = range_stats_df.select(
        "conversation", "range", (preceding_turns - col("first")).alias("shift")
    )
    joined_df = lookup_join(sorted_df, offsets_df, ["conversation", "range"])
    return joined_df.withColumn("part", expr(f"int((row + shift) div {part_turns})"))


def _collect_turns_by_part(turns_df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*_TURN_ORDER_COLUMNS, "role", "text")))
    projected_turns = transform(
        sorted_turns, lambda turn: turn.dropFields(*_TURN_ORDER_COLUMNS)
    )
    return turns_df.groupBy(*_PART_KEY).agg(projected_turns.alias("turns"))


def _with_boundary_states(
    parts_df: DataFrame,
    transition_costs: Column,
    last_part: int,
    fan_in: int,
    costs: RepairCosts,
) -> DataFrame:
    """Add each part's entry and exit ``states`` under the minimum-cost repair of its conversation.

    The cost tables of ``fan_in`` parts form a chain. Chains are combined recursively until one covers all parts.
    """
    cost_table = struct("part", transition_costs.alias("crossings")).alias("table")
    cost_tables_df = parts_df.select(
        "conversation", expr(f"int(part div {fan_in}) AS part"), cost_table
    )
    chains_df = cost_tables_df.groupBy(*_PART_KEY).agg(
        sort_array(collect_list("table"))["crossings"].alias("chain")
    )
    if last_chain := last_part // fan_in:
        combined_costs = map_rows(_chain_costs, _TRANSITION_COSTS_SCHEMA, "chain")
        chains_df = _with_boundary_states(
            materialize(chains_df), combined_costs, last_chain, fan_in, costs
        )
    else:
        chains_df = chains_df.withColumn(
            "states", lit(None).cast(_BOUNDARY_STATES_SCHEMA)
        )
    states = map_rows(
        lambda *chain: _assign_boundary_states(*chain, costs),
        f"array<{_BOUNDARY_STATES_SCHEMA}>",
        "chain",
        "states",
    )
    boundaries_df = chains_df.select(
        *_PART_KEY, posexplode(states).alias("step", "states")
    )
    return parts_df.join(
        boundaries_df.selectExpr(
            "conversation", f"part * {fan_in} + step AS part", "states"
        ),
        _PART_KEY,
    )


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts | None = None,
    template: ChatTemplate | None = None,
    part_turns: int = 2048,
) -> DataFrame:
    """Repair and render conversations from (conv_id, turn, role, text) rows.

    Return one row per ``conv_id`` and ``part``; concatenating the parts' texts in order gives the full conversation.
    ``messages`` holds each message's role, content offsets in ``text``, turn count, and a ``trained`` flag that is true
    only for non-empty assistant messages. The remaining columns are ``n_turns``, ``n_merged``, ``n_inserted``,
    ``n_relabelled`` and ``repair_cost``. Turns are never dropped, truncated or reordered.

    Turns are sorted by number, nulls last, with ties broken by role and then text hash. Duplicate rows count once.
    Null text is treated as empty, null or unknown roles are relabelled, and null IDs form one conversation. Ties between
    equal-cost repairs are broken deterministically. Other columns are ignored, and empty input gives empty output.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    limit_arrow_batches(turns_df.sparkSession)
    costs, template, turns_df = (
        costs or RepairCosts(),
        template or ChatTemplate(),
        _clean_turns(turns_df),
    )
    # Materialize the IDs so Spark knows their size and, if small enough, broadcasts them to avoid shuffling the turns.
    long_conv_ids_df = materialize(
        turns_df.groupBy("conversation")
        .count()
        .filter(col("count") > part_turns)
        .drop("count")
    )
    single_part_df = _collect_turns_by_part(
        turns_df.join(long_conv_ids_df, "conversation", "left_anti").withColumn(
            "part", lit(0)
        )
    )
    numbered_df = _with_part_numbers(
        turns_df.join(long_conv_ids_df, "conversation", "left_semi"), part_turns
    )
    multi_part_df, metrics = materialize_with_metrics(
        _collect_turns_by_part(numbered_df), last_part=F.max("part")
    )
    transition_costs = map_rows(
        lambda roles: _compute_transition_costs(roles, costs),
        _TRANSITION_COSTS_SCHEMA,
        "turns.role",
    )
    multi_part_df = _with_boundary_states(
        multi_part_df,
        transition_costs,
        metrics.last_part or 0,
        max(part_turns, 2),
        costs,
    )
    parts_df = single_part_df.unionByName(multi_part_df, allowMissingColumns=True)
    rendered = map_rows(
        lambda *part: _render_part(*part, costs, template),
        _RENDERED_SCHEMA,
        "turns",
        "states",
    )
    return parts_df.select(
        "conversation.conv_id", "part", rendered.alias("chat")
    ).select("conv_id", "part", "chat.*")
