"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one block:

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

Every control token starts with "<|", which never appears in escaped text: escaping adds a backslash wherever
"<" is followed by zero or more backslashes and "|". Other text is unchanged. Roles are percent-encoded.
"""

from pyspark.sql import DataFrame

from tamiz.functions import sql

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Split conversations into rows spanning this many turn numbers, so no conversation has to fit in a single task.
TURNS_PER_PART = 512


def format_chats(
    turns: DataFrame,
    learned_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as `conv_id`, `part`, `formatted` and `loss_spans`.

    Order by `part` to reconstruct a conversation. With 0-based turns, most have only part 0. The spans
    (0-based `start` and `length`, in code points) cover exactly the escaped texts of `learned_role`.
    Null roles and texts are treated as empty, and text length is unlimited. A null turn sorts first in part 0, and
    null ids form one conversation. Duplicate turns are kept, ordered by role and text. Empty input returns no rows.
    """
    turn_expr = (
        "struct(turn, nvl(role, '') AS role, make_valid_utf8(nvl(text, '')) AS text)"
    )
    normalized_df = turns.selectExpr(
        "conv_id", f"{part_number(turns_per_part)} AS part", f"{turn_expr} AS turn"
    )
    is_learned = f"t.role = {sql.literal(learned_role)} AS learned"
    escape_turn = f"t -> struct(url_encode(t.role) AS role, {is_learned}, {_escape('t.text')} AS text)"
    sorted_turns = sql.columns(
        turns=f"transform(sort_array(collect_list(turn)), {escape_turn})"
    )
    parts_df = normalized_df.groupBy("conv_id", "part").agg(*sorted_turns)

    # A single aggregate() computes the same-role runs (first turn and turn count) and each text's output offset.
    initial_state = """named_struct(
        'runs', cast(array() AS array<struct<role: string, first: int, n: int>>),
        'spans', cast(array() AS array<struct<start: int, length: int>>), 'n_turns', 0, 'n_chars', 0)"""
    last_run = "try_element_at(s.runs, -1)"
    text_offset = f"IF({last_run}.role <=> t.role, {len(SEPARATOR) - len(END)}, {len(START)} + length(t.role) + 1)"
    span_expr = (
        f"named_struct('start', s.n_chars + {text_offset}, 'length', length(t.text))"
    )
    merge_expr = f"""named_struct(
        'runs', IF({last_run}.role <=> t.role,
            slice(s.runs, 1, size(s.runs) - 1) || array(struct(t.role, {last_run}.first, {last_run}.n + 1 AS n)),
            s.runs || array(struct(t.role, s.n_turns + 1 AS first, 1 AS n))),
        'spans', IF(t.learned, s.spans || array({span_expr}), s.spans),
        'n_turns', s.n_turns + 1,
        'n_chars', s.n_chars + {text_offset} + length(t.text) + {len(END)})"""
    layout_df = parts_df.selectExpr(
        "*", f"aggregate(turns, {initial_state}, (s, t) -> {merge_expr}) AS layout"
    )

    body_expr = f"array_join(slice(turns, r.first, r.n).text, {sql.literal(SEPARATOR)})"
    format_block = f"r -> concat({sql.literal(START)}, r.role, '\\n', {body_expr}, {sql.literal(END)})"
    formatted_expr = f"array_join(transform(layout.runs, {format_block}), '')"
    return layout_df.select(
        "conv_id",
        "part",
        *sql.columns(formatted=formatted_expr, loss_spans="layout.spans"),
    )


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Parse `format_chats` output, adding the original `turns` (role, text) and the loss spans' `learned_text`."""
    blocks_expr = (
        f"filter(split(formatted, {_literal_pattern(START)}), block -> block != '')"
    )
    body_expr = f"substring(block, instr(block, '\\n') + 1, length(block) - instr(block, '\\n') - {len(END)})"
    parse_turn = f"text -> struct(url_decode(substring_index(block, '\\n', 1)) AS role, {_unescape('text')} AS text)"
    turns_expr = f"flatten(transform({blocks_expr}, block -> transform(split({body_expr}, {_literal_pattern(SEPARATOR)}), {parse_turn})))"
    span_text_expr = _unescape("substring(formatted, span.start + 1, span.length)")
    learned_text_expr = (
        f"array_join(transform(loss_spans, span -> {span_text_expr}), '')"
    )
    return formatted.select(
        "conv_id",
        "part",
        "formatted",
        "loss_spans",
        *sql.columns(turns=turns_expr, learned_text=learned_text_expr),
    )


def part_number(turns_per_part: int = TURNS_PER_PART) -> str:
    """Return a SQL expression for the conversation part that a turn belongs to."""
    return f"nvl(turn div {turns_per_part}, 0)"


def _escape(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, r'<(?=\\*+\|)', r'<\\')"


def _unescape(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, r'<\\(?=\\*+\|)', '<')"


def _literal_pattern(token: str) -> str:
    return rf"r'\Q{token}\E'"
