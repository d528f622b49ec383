"""A plain-Python shredder written straight from the parsing rules, used as a brute-force
check of the Spark jobs on small inputs."""

from __future__ import annotations

import re

MESSAGE_START = re.compile(r"^[ \t\x0b\x1c﻿]*(?=MSH\|)", re.M)

FIXED = [
    "MSH_1_6", "MSH_1_9", "MSH_1_3", "PID_1_22", "PID_1_10", "PID_1_5", "PID_1_7", "PID_1_8",
    "PID_1_11", "PID_1_13", "PID_1_18", "PV1_1_2", "PV1_1_3", "NTE_1_3", "OBR_1_3", "ORC_1_3",
]


def decode(content: bytes) -> str:
    text = content.decode("utf-8", errors="replace")
    return text.replace("\r\n", "\n").replace("\r", "\n")


def messages(text: str) -> list[str]:
    starts = [m.end() for m in MESSAGE_START.finditer(text)]
    cuts = [m.start() for m in MESSAGE_START.finditer(text)]
    out = []
    for i, start in enumerate(starts):
        end = cuts[i + 1] if i + 1 < len(cuts) else len(text)
        out.append(text[start:end].rstrip())
    return out


def messages_anywhere(text: str) -> list[str]:
    return ["MSH" + piece for piece in text.split("MSH")[1:]]


def segments(message: str) -> list[str]:
    return [s for s in (line.strip() for line in message.split("\n")) if "|" in s]


def segment_rows(message: str) -> list[tuple]:
    counts: dict[str, int] = {}
    rows = []
    for line_no, seg in enumerate(segments(message), start=1):
        label = seg.split("|", 1)[0]
        counts[label] = counts.get(label, 0) + 1
        rows.append((line_no, label, counts[label], seg))
    return rows


def field_rows(message: str) -> list[tuple]:
    rows = []
    for _, label, occurrence, seg in segment_rows(message):
        tokens = seg.split("|")
        for position, token in enumerate(tokens):
            rows.append((label, occurrence, position, str(occurrence) if position == 0 else token))
    return rows


def fixed_fields(message: str) -> dict:
    segs = segments(message)
    first: dict[str, list[str]] = {}
    for seg in segs:
        tokens = seg.split("|")
        first.setdefault(tokens[0], tokens)
    out = {}
    for name in FIXED:
        label, _, position = name.split("_")
        tokens = first.get(label)
        k = int(position)
        out[name] = tokens[k] if tokens is not None and k < len(tokens) else ""
    obs = []
    obx = [seg.split("|") for seg in segs if seg.split("|")[0] == "OBX"][:99]
    for i, tokens in enumerate(obx, start=1):
        if len(tokens) <= 3:
            continue
        field = dict(enumerate(tokens))
        obs.append({"obx_num": i, "test": field[3], "result": field.get(5), "observed_at": field.get(14)})
    out["observations"] = obs
    return out
