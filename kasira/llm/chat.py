"""Chat formatting with typed content parts, reversible escapes and a loss mask.

A message is a list of parts: text, images, audio and documents. A visitor
flattens them in order. Neighbouring texts are joined and escaped as one, so no
control string can arise where they meet; everything else becomes a numbered
placeholder with a reference to its file and the number of tokens it will
expand to. Control strings all begin with ``<|``; inside texts this pair is
broken by a backslash and backslashes are doubled, so no message can forge a
turn and every text can be read back exactly.

The formatted conversation is the concatenation of its turns, one row each, so
a conversation of any length is never held in memory as a whole.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
PARTS_TYPE = ("array<struct<type: string, text: string, ref: string, width: int, height: int, "
              "seconds: double, pages: int>>")
FORMATTED_TYPE = ("conv_id long, turn long, formatted string, loss_start long, loss_end long, "
                  "attachments array<struct<kind: string, ref: string, tokens: long>>")

PATCH = 28             # an image takes one token per square of this many pixels
AUDIO_TOKENS = 25      # per second
PAGE_TOKENS = 1024


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


@dataclass
class PartVisitor:
    """Turns the parts of one message into text with placeholders; unknown kinds count as documents."""

    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['type']}", self.visit_document)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        tokens = math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH)
        return self._attach("image", part, tokens)

    def visit_audio(self, part: dict) -> str:
        return self._attach("audio", part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS))

    def visit_document(self, part: dict) -> str:
        return self._attach("document", part, (part["pages"] or 0) * PAGE_TOKENS)

    def _attach(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append({"kind": kind, "ref": part["ref"], "tokens": max(tokens, 1)})
        return f"<|{kind} {len(self.attachments)}|>"


def joined_texts(parts: list[dict] | None) -> Iterator[dict]:
    """The parts that are not null, neighbouring texts as one."""
    for is_text, run in groupby(filter(None, parts or ()), key=lambda part: part["type"] == "text"):
        if is_text:
            yield {"type": "text", "text": "".join(part["text"] or "" for part in run)}
        else:
            yield from run


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """``(formatted, loss_start, loss_end, attachments)``; only what assistants say is under the loss."""
    visitor = PartVisitor()
    head = TURN + escape(role or "").replace("\n", "\\n") + "\n"
    body = "".join(map(visitor.visit, joined_texts(parts)))
    span = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return head + body + END, *span, visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn; placeholders stay in the text."""
    role, _, body = formatted.removeprefix(TURN).removesuffix(END).partition("\n")
    return unescape(role), unescape(body)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One formatted row per message of ``messages(conv_id, turn, role, parts)``.

    ``loss_start`` and ``loss_end`` delimit the characters under the loss. Null
    roles, parts and texts count as empty; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
        for batch in batches:
            made = [format_turn(role.as_py(), parts.as_py()) for role, parts in zip(batch[2], batch[3], strict=True)]
            text, start, end, files = zip(*made, strict=True) if made else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array(text, pa.string()), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(files, kinds)],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role",
                           F.col("parts").cast(PARTS_TYPE)).mapInArrow(run, FORMATTED_TYPE)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation, in order of turns.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    n_attachments, attachment_tokens)``.
    Turns that share a number are taken in order of their formatted text. The
    rows of a conversation are streamed, so its length does not matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, open_conversation = None, None

        def close(conv_id: int | None, c: dict) -> pa.RecordBatch:
            row = {"conv_id": conv_id, "n_turns": c["n"], "turns_sha256": c["turns"].hexdigest(),
                   "loss_chars": c["chars"], "loss_sha256": c["loss"].hexdigest(), "formatted_chars": c["size"],
                   "n_attachments": c["files"], "attachment_tokens": c["tokens"]}
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in row.values()], list(row))

        for batch in batches:
            for conv_id, text, start, end, files, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_conversation is None or conv_id != key:
                    if open_conversation is not None:
                        yield close(key, open_conversation)
                    key = conv_id
                    open_conversation = {"n": 0, "chars": 0, "size": 0, "files": 0, "tokens": 0,
                                         "turns": hashlib.sha256(), "loss": hashlib.sha256()}
                c = open_conversation
                role, said = read_turn(text)
                learned = unescape(text[start:end])
                c["turns"].update(f"{role}\n{said}\n".encode())
                c["loss"].update(learned.encode())
                c["n"], c["chars"], c["size"] = c["n"] + 1, c["chars"] + len(learned), c["size"] + len(text)
                c["files"], c["tokens"] = c["files"] + files, c["tokens"] + tokens
        if open_conversation is not None:
            yield close(key, open_conversation)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").select(
        "conv_id", "formatted", "loss_start", "loss_end", F.size("attachments").cast("long").alias("n_attachments"),
        F.expr("aggregate(attachments, 0L, (n, a) -> n + a.tokens)").alias("attachment_tokens")).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, n_attachments long, attachment_tokens long")


def text_messages(conversations: DataFrame) -> DataFrame:
    """``conversations(conv_id, turn, role, text)`` as messages of one text part each."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), *(
        F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"),
                                                  ("seconds", "double"), ("pages", "int"))))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))
