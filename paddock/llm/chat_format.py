"""Conversations as training text that a grammar reads back without loss.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``. A control string always marks a turn, wherever it stands, as a
tokenizer reads it. After each turn is written it is parsed again; if the parser
does not return the same role and text, the turn's control strings are escaped
until it does. So none is left inside a role or text. A conversation comes as one or more parts, cut between turns, so
that one with very many turns needs no more memory than others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A control string with any number of escapes, or an escaped line feed, which only a role needs.
CONTROL = re.compile(r"<(\\*)(\|im_(?:start|end)\|>)")
#: A "<" that begins no control string.
INNER = r"<(?!\|im_(?:start|end)\|>)"
TURN = re.compile(rf"{re.escape(START)}([^<\n]*(?:{INNER}[^<\n]*)*)\n([^<]*(?:{INNER}[^<]*)*){re.escape(END)}\n")
PARTS = "conv_id long, part int, formatted string, loss_spans array<struct<start: int, end: int>>"


def _escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1\2", text)


def _unescape(text: str) -> str:
    return CONTROL.sub(lambda m: f"<{m[1][1:]}{m[2]}", text)


def _role(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A")


def parse_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, where the written text begins and ends) of each turn; an error if anything else is there."""
    at = 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        role = _unescape(turn[1]).replace("%0A", "\n").replace("%25", "%")
        yield role, _unescape(turn[2]), turn.start(2), turn.end(2)
        at = turn.end()


def format_turn(role: str, text: str) -> str:
    """One turn that parses back to the same role and text."""
    name, body = _role(role), text
    while True:
        written = f"{START}{name}\n{body}{END}\n"
        try:
            if [(r, t) for r, t, _, _ in parse_turns(written)] == [(role, text)]:
                return written
        except ValueError:
            pass
        if body != (escaped := _escape(text)):
            body = escaped
        else:
            name = _escape(_role(role))


def format_conversations(turns: DataFrame, learn_role: str = "assistant", part_chars: int = 1 << 20) -> DataFrame:
    """Write all conversations: ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, those without a number first; ties go by role and
    text. A null role or text counts as empty, and repeated rows are repeated
    turns. ``loss_spans`` are the character ranges of ``formatted`` that hold
    texts of ``learn_role``. A part ends with the turn that fills it. The parts
    of a conversation follow one another within one partition.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, part, written, spans, size = None, 0, [], [], 0
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if written and (conv_id != now or size >= part_chars):
                    done.append((now, part, "".join(written), spans))
                    part, written, spans, size = part + 1, [], [], 0
                if conv_id != now:
                    now, part = conv_id, 0
                turn = format_turn(role, text)
                if role == learn_role:
                    _, _, a, b = next(parse_turns(turn))
                    spans.append((size + a, size + b))
                written.append(turn)
                size += len(turn)
            yield pd.DataFrame(done, columns=["conv_id", "part", "formatted", "loss_spans"])
        if written:
            yield pd.DataFrame([(now, part, "".join(written), spans)], columns=["conv_id", "part", "formatted", "loss_spans"])

    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInPandas(run, PARTS)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up each: turns, and lengths and hashes of all and of learnt text.

    Takes the output of ``format_conversations`` as it stands, with the parts
    of a conversation in order. The hash over the turns takes role, line feed,
    text and line feed of each.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for conv_id, formatted, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"], strict=True):
                if conv_id != now:
                    if state:
                        done.append((now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse_turns(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in spans:
                    text = _unescape(formatted[span["start"] : span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(formatted)
            yield pd.DataFrame(done, columns=columns)
        if state:
            yield pd.DataFrame([(now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])], columns=columns)

    return parts.select("conv_id", "formatted", "loss_spans").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
