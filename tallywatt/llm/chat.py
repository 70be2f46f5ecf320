"""Format chat turns with typed content parts as training text, with a loss mask and a list of attachments.

A visitor flattens each turn's parts into *pieces*: text, or an attachment rendered as a numbered placeholder.
Turns are grouped into *segments* of bounded length, so a very long conversation is distributed across many tasks.
Text is shuffled once; numbering across segments uses only per-segment counts. Everything runs in the JVM.
Segments skewed by many duplicate or null turn numbers are handled separately: sorted across tasks and split by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tallywatt.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from tallywatt.llm.content_parts import (
    ATTACHMENT_KINDS,
    TEXT_KIND,
    Flattener,
    PartVisitor,
    is_attachment,
    normalize_parts,
    piece,
)
from tallywatt.llm.support.ranks import with_rank
from tallywatt.llm.support.scratch import Scratch, stored
from tallywatt.operators.joins import broadcast_if_small

# A bucket of turn numbers is skewed if it averages more than this many rows per turn number.
SKEW_FACTOR = 8

_MARKER = "marker"
_DEFAULT_FLATTENER = Flattener()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    flattener: PartVisitor = _DEFAULT_FLATTENER,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and either typed ``parts`` or plain ``text``.

    Returns one row per ``conv_id`` and ``segment``, numbered from 0 to ``n_segments - 1``. A segment holds a bucket of
    ``segment_turns`` turn numbers; a bucket with over ``SKEW_FACTOR * segment_turns`` rows is split into segments of
    at most ``segment_turns`` rows. Concatenating ``formatted`` in segment order gives the full conversation.
    Each row also has ``n_turns``, ``loss_spans`` (start, end) covering the text of ``trained_roles``, ``attachments``
    (number, kind, uri, tokens, turn_no, start, end) and their total ``attachment_tokens``. Offsets are 0-based code
    point positions within the segment; turn and attachment numbers are 1-based across the conversation. The loss mask
    excludes markers and placeholders.

    A null role, text or part is treated as empty, invalid UTF-8 becomes U+FFFD, and text is never truncated. Null turn
    numbers sort last, ties are broken by role and then content, and duplicate rows are kept as separate turns. Null
    ids form a single conversation. Other columns are ignored, and empty input produces no rows.
    """
    if segment_turns < 1:
        raise ValueError("A segment holds one turn number at least")
    turn_number = col("turn").cast("long")
    turn_bucket = call_function("div", turn_number, lit(segment_turns)).alias("stretch")
    keyed = turns.select(
        struct("conv_id", turn_bucket, lit(0).cast("long").alias("cut")).alias("key"),
        turn_number.alias("turn"),
        make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role"),
        normalize_parts(turns).alias("parts"),
    )
    pieces = transform("parts", flattener.visit)
    keyed = _split_skewed_segments(keyed, pieces, segment_turns)
    flattened = keyed.select("key", "turn", "role", pieces.alias("pieces"))
    turn_window = Window.partitionBy("key").orderBy(
        asc_nulls_last("turn"), "role", "pieces"
    )
    turn_no = col("turns_before") + row_number().over(turn_window)
    numbered = flattened.join(_compute_segment_offsets(keyed), "key").withColumn(
        "turn_no", turn_no
    )
    return _assemble_segments(
        _placed(_marked(numbered, template), template), trained_roles
    )


def parse_chats(
    chats: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Add the ``turns`` parsed from each formatted text, and the unescaped ``loss_text`` covered by its loss mask."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substr("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    loss_text = array_join(transform("loss_spans", extract_span), "")
    return chats.withColumns(
        {"turns": template.parse(col("formatted")), "loss_text": loss_text}
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests of each parsed conversation, for round-trip validation against the source.

    ``turns_sha256`` hashes each role and text as a line, and ``loss_sha256`` hashes the text covered by the loss mask.
    Partial digests can't be merged, so each conversation must fit in a single string. Only multi-segment
    conversations are shuffled.
    """
    lines = expr(
        r"transform(turns, turn -> concat(turn.role, '\n', array_join(turn.texts, ''), '\n'))"
    )
    segments = parse_chats(chats, template).withColumns(
        {
            "n_turns": size("turns"),
            "transcript": array_join(lines, ""),
            "formatted_chars": length("formatted"),
        }
    )
    count_cols = ("n_turns", "formatted_chars", "attachment_tokens")
    text_cols = ("transcript", "loss_text")
    text_aggs = (
        array_join(sort_array(collect_list(struct("segment", name)))[name], "")
        for name in text_cols
    )
    multi_segment = (
        segments.where("n_segments > 1")
        .groupBy("conv_id")
        .agg(*map(F.sum, count_cols), *text_aggs)
    )
    conversations = (
        segments.where("n_segments = 1")
        .select("conv_id", *count_cols, *text_cols)
        .union(multi_segment)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )


def _split_skewed_segments(
    turns: DataFrame, pieces: Column, segment_turns: int
) -> DataFrame:
    """Split skewed buckets into chunks of ``segment_turns`` rows via ``key.cut``. Skew detection reads no text."""
    skewed_keys = (
        turns.groupBy("key")
        .count()
        .where(col("count") > SKEW_FACTOR * segment_turns)
        .select("key")
    )
    num_skewed = skewed_keys.count()
    if not num_skewed:
        return turns
    skewed_keys = broadcast_if_small(stored(skewed_keys), num_skewed)
    with Scratch(turns.sparkSession) as scratch:
        # Without a unique id per row, all duplicates of a row would be sorted in a single task.
        tiebreakers = {"pieces": pieces, "copy": monotonically_increasing_id()}
        skewed_turns = scratch.table(
            turns.join(skewed_keys, "key", "left_semi").withColumns(tiebreakers)
        )
        ranked = with_rank(
            skewed_turns, ["key", asc_nulls_last("turn"), "role", *tiebreakers], scratch
        )
        split_key = col("key").withField("cut", expr(f"rank div {segment_turns}"))
        rekeyed = stored(ranked.withColumn("key", split_key).select(*turns.columns))
    return turns.join(skewed_keys, "key", "left_anti").union(rekeyed)


def _compute_segment_offsets(turns: DataFrame) -> DataFrame:
    """Compute each segment's index in its conversation and the number of preceding turns and attachments."""
    num_attachments = size(F.filter("parts.type", is_attachment))
    counts = turns.groupBy("key").agg(
        count("*").alias("turns"), F.sum(num_attachments).alias("attached")
    )
    conv_window = Window.partitionBy("key.conv_id").orderBy(
        asc_nulls_last("key.stretch"), "key.cut"
    )
    unbounded_window = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        "key",
        (row_number().over(conv_window) - 1).alias("segment"),
        count("*").over(unbounded_window).alias("n_segments"),
        *(
            (F.sum(name).over(conv_window) - col(name)).alias(f"{name}_before")
            for name in ("turns", "attached")
        ),
    )


def _marked(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode turns into one row per marker, attachment and run of text.

    Adjacent text parts are concatenated before escaping, because a marker could span two parts.
    """
    pieces, role = col("pieces"), col("role")
    attachment_positions = array_compact(
        transform(pieces, lambda x, i: when(x["kind"] != TEXT_KIND, i + 1))
    )
    with_boundaries = turns.withColumn(
        "cuts", concat(array(lit(0)), attachment_positions, array(size(pieces) + 1))
    )

    def build_run(boundary: Column, prev_index: Column) -> Column:
        start = get("cuts", prev_index) + 1
        text = template.escape(
            array_join(F.slice(pieces, start, boundary - start)["text"], "")
        )
        return array(
            piece(TEXT_KIND, text),
            coalesce(get(pieces, boundary - 1), piece(_MARKER, template.closer(role))),
        )

    opener = concat_ws(
        "", when(col("turn_no") == 1, template.begin), template.opener(role)
    )
    runs = flatten(transform(F.slice("cuts", 2, size("cuts")), build_run))
    exploded = posexplode(concat(array(piece(_MARKER, opener)), runs)).alias(
        "piece_no", "piece"
    )
    return with_boundaries.select(
        "key", "segment", "n_segments", "attached_before", "turn_no", "role", exploded
    )


def _placed(pieces: DataFrame, template: ChatTemplate) -> DataFrame:
    """Number the attachments, and add each piece's rendered text (``shows``) and its start and end offsets."""
    running_window = (
        Window.partitionBy("key")
        .orderBy("turn_no", "piece_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_attachment_piece = col("piece.kind").isin(*ATTACHMENT_KINDS)
    attachment_no = col("attached_before") + count_if(is_attachment_piece).over(
        running_window
    )
    placeholder = template.placeholder(col("piece.kind"), col("number"))
    return (
        pieces.withColumn("number", when(is_attachment_piece, attachment_no))
        .withColumn(
            "shows", when(is_attachment_piece, placeholder).otherwise(col("piece.text"))
        )
        .withColumn("end", F.sum(length("shows")).over(running_window).cast("int"))
        .withColumn("start", col("end") - length("shows"))
    )


def _assemble_segments(pieces: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_nonempty = col("start") < col("end")
    is_trained = (
        is_nonempty
        & (col("piece.kind") == TEXT_KIND)
        & col("role").isin(*trained_roles)
    )
    attachment_fields = (
        "number",
        "piece.kind",
        "piece.uri",
        "piece.tokens",
        "turn_no",
        "start",
        "end",
    )
    segments = pieces.groupBy(
        "key", col("key.conv_id").alias("conv_id"), "segment", "n_segments"
    ).agg(
        count_if(col("piece_no") == 0).alias("n_turns"),
        array_join(collect_sorted(is_nonempty, "start", "shows")["shows"], "").alias(
            "formatted"
        ),
        collect_sorted(is_trained, "start", "end").alias("loss_spans"),
        collect_sorted(isnotnull("number"), *attachment_fields).alias("attachments"),
        coalesce(F.sum("piece.tokens"), lit(0)).alias("attachment_tokens"),
    )
    return segments.drop("key")
