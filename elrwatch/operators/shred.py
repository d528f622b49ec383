"""Shredding HL7 v2 text into messages, segments, fields and the stored message layout.

Every step is a narrow transformation: a file's messages, a message's segments and a segment's
fields all stay in the row they came from, so splitting a whole feed needs no shuffle. Arrays
and higher-order functions (``filter``, ``transform``) do the per-message work in the JVM.

Field addressing keeps the stored convention: position 0 is the occurrence number of the
segment label within the message and position k is the k-th '|' token after the label, so in
MSH position k is standard field k+1.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from elrwatch.functions.text import MESSAGE_START, decode_text, rstrip, strip
from elrwatch.schema import FIXED_FIELDS, MAX_OBSERVATIONS

PIPE = r"\|"


def _pieces(text: Column, boundary: str) -> Column:
    """Array of message texts in file order."""
    if boundary == "segment":
        parts = F.split(text, MESSAGE_START)
        return F.transform(F.filter(parts, lambda p: p.startswith("MSH|")), rstrip)
    if boundary == "anywhere":
        parts = F.split(text, "MSH")
        rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
        return F.transform(rest, lambda p: F.concat(F.lit("MSH"), p))
    raise ValueError(f"unknown boundary {boundary!r}; use 'segment' or 'anywhere'")


def split_batches(files: DataFrame, boundary: str = "segment", keep: list[str] | None = None) -> DataFrame:
    """One row per message: (path, message_no, message), or other columns of the file (``keep``) for path.

    ``boundary="segment"`` cuts only where a line begins with "MSH|" (after optional spaces,
    tabs, MLLP framing bytes or a byte-order mark), drops text before the first message and
    removes trailing white space; a name such as RAMSHAW never splits a message.
    ``boundary="anywhere"`` cuts at every "MSH", as a plain text split would, and keeps each
    piece as "MSH" + piece.

    ``files`` needs ``path`` and either ``text`` (already decoded) or raw ``content``.
    """
    text = F.col("text") if "text" in files.columns else decode_text(F.col("content"))
    keep = ["path"] if keep is None else keep
    return files.select(*keep, F.posexplode(_pieces(text, boundary)).alias("pos", "message")).select(
        *keep, (F.col("pos") + 1).alias("message_no"), "message"
    )


def message_texts(content: Column) -> Column:
    """Array of the messages in a file's raw bytes, in file order, cut as ``split_batches`` does."""
    return _pieces(decode_text(content), "segment")


def segment_lines(message: Column) -> Column:
    """The message's kept lines: stripped of white space, dropping lines without a '|'."""
    lines = F.transform(F.split(message, "\n"), strip)
    return F.filter(lines, lambda line: line.contains("|"))


def _label(line: Column) -> Column:
    return F.substring_index(line, "|", 1)


def _first_segment_fields(segments: Column, label: str) -> Column:
    """Tokens of the first segment with this label, or NULL when there is none."""
    first = F.get(F.filter(segments, lambda s: s.startswith(label + "|")), 0)
    return F.split(first, PIPE)


def fixed_labels() -> list[str]:
    """Segment labels the sixteen stored fields come from, in first-use order."""
    return list(dict.fromkeys(name.split("_")[0] for name in FIXED_FIELDS))


def label_token_columns(segments: Column) -> list[Column]:
    """One column ``_<LABEL>`` per fixed label: the tokens of its first segment (NULL when the
    message has none). Selecting these first lets each label's segment search run once per
    message, however many fields are then read from it."""
    return [_first_segment_fields(segments, label).alias(f"_{label}") for label in fixed_labels()]


def fixed_field_columns(segments: Column | None = None) -> list[Column]:
    """The sixteen stored fields; absent fields are ''.

    With ``segments`` given, fields are read straight from the segment array. Without it they
    are read from the ``_<LABEL>`` columns made by ``label_token_columns``.
    """
    by_label: dict[str, Column] = {}
    columns = []
    for name in FIXED_FIELDS:
        label, _, position = name.split("_")
        if label not in by_label:
            by_label[label] = (
                _first_segment_fields(segments, label) if segments is not None else F.col(f"_{label}")
            )
        columns.append(F.coalesce(F.get(by_label[label], int(position)), F.lit("")).alias(name))
    return columns


def observation_array(segments: Column, max_repeats: int = MAX_OBSERVATIONS) -> Column:
    """Each OBX in order as (obx_num, test, result, observed_at) from fields 3, 5 and 14.

    obx_num counts OBX segments in the message (not the set ID the sender wrote). An OBX too
    short to have field 3 uses up its number and adds nothing. Missing fields are NULL.
    """
    obx = F.slice(F.filter(segments, lambda s: s.startswith("OBX|")), 1, max_repeats)
    tokens = F.transform(obx, lambda s: F.split(s, PIPE))
    numbered = F.transform(
        tokens,
        lambda t, i: F.struct(
            (i + 1).cast("int").alias("obx_num"),
            F.get(t, 3).alias("test"),
            F.get(t, 5).alias("result"),
            F.get(t, 14).alias("observed_at"),
        ),
    )
    return F.filter(numbered, lambda o: o["test"].isNotNull())


def select_fixed_fields(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages (with a ``message`` text column) to the stored layout.

    Returns ``keep`` columns (default path, message_no), the sixteen fixed fields and
    observations, one row per message, without deduplication.
    """
    keep = ["path", "message_no"] if keep is None else keep
    staged = messages.select(*keep, segment_lines(F.col("message")).alias("_segments"))
    by_label = staged.select(
        *keep,
        *label_token_columns(F.col("_segments")),
        observation_array(F.col("_segments")).alias("observations"),
    )
    return by_label.select(*keep, *fixed_field_columns(), "observations")


def shred_files(files: DataFrame, boundary: str = "segment", keep: list[str] | None = None) -> DataFrame:
    """File drop straight to the stored layout, with path (or the file columns ``keep``) and message_no."""
    keep = ["path"] if keep is None else keep
    return select_fixed_fields(split_batches(files, boundary, keep), [*keep, "message_no"])


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, although ``body`` uses it inside
    a function that runs for every element."""
    return F.get(F.transform(F.array(value), body), 0)


def _segment_structs(message: Column) -> Column:
    """Array of (line_no, label, occurrence, segment) for the message's kept lines.

    Lines are numbered label by label and then put back in order, so the work grows with the
    lines times the (few) labels of a message.
    """
    numbered = F.transform(
        segment_lines(message),
        lambda line, i: F.struct(
            (i + 1).cast("int").alias("line_no"), _label(line).alias("label"), line.alias("segment")
        ),
    )

    def of_label(lines: Column, label: Column) -> Column:
        return F.transform(
            F.filter(lines, lambda line: line["label"] == label),
            lambda line, k: F.struct(
                line["line_no"].alias("line_no"),
                line["label"].alias("label"),
                (k + 1).cast("int").alias("occurrence"),
                line["segment"].alias("segment"),
            ),
        )

    def number(lines: Column) -> Column:
        labels = F.array_distinct(F.transform(lines, lambda line: line["label"]))
        return F.sort_array(F.flatten(F.transform(labels, lambda label: of_label(lines, label))))

    return _once(numbered, number)


def explode_segments(messages: DataFrame) -> DataFrame:
    """One row per kept line: (path, message_no, line_no, label, occurrence, segment).

    occurrence numbers each label 1, 2, ... within its message in line order.
    """
    return messages.select(
        "path", "message_no", F.inline(_segment_structs(F.col("message")))
    )


def explode_fields(segments: DataFrame) -> DataFrame:
    """Segments to the long field form: (path, message_no, label, occurrence, position, value).

    Position 0 holds the occurrence number as text; empty and trailing fields are kept and
    components (^ ~ & \\) are left untouched.
    """
    exploded = segments.select(
        "path",
        "message_no",
        "label",
        "occurrence",
        F.posexplode(F.split(F.col("segment"), PIPE)).alias("position", "token"),
    )
    value = F.when(F.col("position") == 0, F.col("occurrence").cast("string")).otherwise(
        F.col("token")
    )
    return exploded.select(
        "path",
        "message_no",
        "label",
        "occurrence",
        F.col("position").cast("int").alias("position"),
        value.alias("value"),
    )


def _parsed_address(address: str, separator: tuple[str, str]) -> tuple[str, int, int] | None:
    """(label, occurrence, position) of a field address; parsed from the right, since a label may hold
    the separator itself. None when it is no field address."""
    number = "(0|[1-9][0-9]*)"
    parts = re.fullmatch(f"(.*){re.escape(separator[0])}{number}{re.escape(separator[1])}{number}", address, re.DOTALL)
    return (parts[1], int(parts[2]), int(parts[3])) if parts else None


def field_addresses(messages: DataFrame, separator: tuple[str, str] = ("_", "_")) -> list[str]:
    """Every field address in the messages, by label, occurrence and position. They become the
    columns of a pivot, so they are returned as a list.

    A segment has every position up to its last, so the longest segment of each label and
    occurrence tells all addresses.
    """
    segments = messages.select(F.inline(_segment_structs(F.col("message"))))
    fields = F.max(F.size(F.split("segment", PIPE))).alias("fields")
    found = segments.groupBy("label", "occurrence").agg(fields).collect()
    return [
        f"{label}{separator[0]}{occurrence}{separator[1]}{position}"
        for label, occurrence, count in sorted(map(tuple, found))
        for position in range(count)
    ]


def pivot_fields(
    messages: DataFrame,
    addresses: list[str] | None = None,
    separator: tuple[str, str] = ("_", "_"),
) -> DataFrame:
    """One row per message, one string column per field address ``LABEL_occurrence_position``.

    A message lacking an address has NULL there; '' is kept. ``addresses`` defaults to every
    address present in the data (see ``field_addresses``); pass the ones wanted for a narrow
    table. The message rows themselves are not shuffled. A message's segments are looked up once
    each and fields taken by position, so the work grows with the fields and not with their square.
    """
    if addresses is None:
        addresses = field_addresses(messages, separator)
    parsed = [_parsed_address(address, separator) for address in addresses]
    wanted = {segment: f"_{i}" for i, segment in enumerate(dict.fromkeys(p[:2] for p in parsed if p))}
    by_segment = F.map_from_entries(
        F.transform(
            _segment_structs(F.col("message")),
            lambda s: F.struct(F.concat(s["occurrence"].cast("string"), F.lit("|"), s["label"]), s["segment"]),
        )
    )
    staged = messages.select("path", "message_no", by_segment.alias("_segments")).select(
        "path",
        "message_no",
        *[
            F.split(F.col("_segments").getItem(f"{occurrence}|{label}"), PIPE).alias(name)
            for (label, occurrence), name in wanted.items()
        ],
    )

    def field(place: tuple[str, int, int] | None) -> Column:
        if place is None:
            return F.lit(None).cast("string")
        tokens = F.col(wanted[place[:2]])
        return F.get(tokens, place[2]) if place[2] else F.when(tokens.isNotNull(), F.lit(str(place[1])))

    return staged.select("path", "message_no", *[field(p).alias(a) for p, a in zip(parsed, addresses)])


def file_message_counts(files: DataFrame) -> DataFrame:
    """Per file with at least one message: (path, sender, messages).

    sender is position 3 of the first message's header (MSH-4), '' when absent. The count
    comes from the file's own row, so no shuffle is needed.
    """
    text = F.col("text") if "text" in files.columns else decode_text(F.col("content"))
    staged = files.select("path", _pieces(text, "segment").alias("_messages"))
    first_line = strip(F.get(F.split(F.get(F.col("_messages"), 0), "\n"), 0))
    sender = F.coalesce(F.get(F.split(first_line, PIPE), 3), F.lit(""))
    return staged.where(F.size("_messages") > 0).select(
        "path", sender.alias("sender"), F.size("_messages").cast("long").alias("messages")
    )
