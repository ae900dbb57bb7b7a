"""Chat formatting for records of different layouts.

The nested field paths of a JSON record are hashed; the hash selects a
declarative mapping that turns the record into canonical turns. Turns are then
rendered with a template that marks them and escapes control strings inside
texts, so that the original turns can be read back.

A null text, role or field is empty. A record whose fields fit no mapping gives
one row without a role that carries its fingerprint, and is left out of
conversations. Turns with equal numbers are ordered by role and text; repeated
rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns: pairs of role and text, each a field path,
    or a fixed role written ``=role``. Fields joined by ``+`` form one text.
    With ``each``, the paths are looked up in every element of that list."""

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    #: Further fields that belong to the layout, such as the turn's number.
    also: tuple[str, ...] = ()
    #: Whether roles may go by the names in ``ROLES``.
    renamed: bool = True

    def paths(self) -> frozenset[str]:
        named = {p for role, text in self.turns for p in (*text.split("+"), role) if not p.startswith("=")}
        return frozenset({f"{self.each}[].{p}" if self.each else p for p in named} | set(self.also))


MAPPINGS = [
    Mapping((("role", "text"),), also=("turn",), renamed=False),
    Mapping((("role", "content"),), each="messages"),
    Mapping((("from", "value"),), each="conversations"),
    *[
        Mapping((*system, ("=user", asked), ("=assistant", answer)))
        for system in ((), (("=system", "system"),))
        for asked in ("prompt", "instruction", "instruction+input", "question")
        for answer in ("completion", "response", "output", "answer")
    ],
]
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """The paths of all fields that hold no further fields."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list) and any(isinstance(x, dict) for x in value):
        for inner in value:
            yield from field_paths(inner, f"{at}[]")
    else:
        yield at


def fingerprint(paths: frozenset[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _turns(record: dict, mapping: Mapping) -> Iterator[tuple[str, str]]:
    text_of = lambda value: "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    for item in (record.get(mapping.each) or []) if mapping.each else [record]:
        for role, text in mapping.turns:
            name = role[1:] if role.startswith("=") else text_of(item.get(role))
            said = "\n".join(x for x in (text_of(item.get(p)) for p in text.split("+")) if x)
            if said or role != "=system":  # an empty system field is no turn
                yield ROLES.get(name, name) if mapping.renamed else name, said


def canonical_turns(records: DataFrame, mappings: list[Mapping] = MAPPINGS) -> DataFrame:
    """Turns of JSON records. ``records`` has ``conv_id``, ``turn`` (a number
    that orders the records of a conversation) and ``record``. Fields that no
    mapping names are ignored."""
    known = frozenset().union(*(m.paths() for m in mappings))
    chosen = {fingerprint(m.paths()): m for m in mappings}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, turn, text in zip(*(c.to_pylist() for c in batch.columns)):
                record = json.loads(text or "{}")
                record = record if isinstance(record, dict) else {}
                layout = fingerprint(known.intersection(field_paths(record)))
                if mapping := chosen.get(layout):
                    rows += [(conv, turn, k, role, said, layout) for k, (role, said) in enumerate(_turns(record, mapping))]
                else:
                    rows.append((conv, turn, 0, None, None, layout))
            columns = list(zip(*rows)) or [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "turn", "part", "role", "text", "layout"])

    wanted = records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record")
    return wanted.mapInArrow(run, "conv_id long, turn long, part int, role string, text string, layout string")


@dataclass(frozen=True)
class Template:
    """Marks of a turn. Control strings, its own and those of other templates,
    begin with ``<`` or ``[``; inside a text each gets a backslash after that
    character, and so does each that already has backslashes there."""

    begin: str = "<|turn|>"
    end: str = "<|end|>"
    controls: tuple[str, ...] = ("<|turn|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    #: Role whose texts are trained on.
    trained: str = "assistant"

    def _rest(self) -> str:
        return "|".join(re.escape(c[1:]) for c in self.controls)

    def escape(self, text: str) -> str:
        return re.sub(rf"([<\[])(\\*)({self._rest()})", r"\1\\\2\3", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"([<\[])\\(\\*)({self._rest()})", r"\1\2\3", text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
        """The formatted conversation and the spans of it that are trained on."""
        parts, at, spans = [], 0, []
        for role, text in turns:
            head = self.begin + self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
            body = self.escape(text)
            if role == self.trained:
                spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(head + body + self.end + "\n")
            at += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The turns of a formatted conversation."""
        turn = re.compile(re.escape(self.begin) + r"([^\n]*)\n(.*?)" + re.escape(self.end) + "\n", re.DOTALL)
        plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))
        return [(plain(role), self.unescape(text)) for role, text in turn.findall(formatted)]


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``, the character
    spans to train on."""
    order = F.struct("turn", "part", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.where("role is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(order)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [template.render([(t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            spans = pa.array([s for _, s in done], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f for f, _ in done], pa.string()), spans], ["conv_id", "formatted", "loss_spans"])

    return grouped.mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>")


def read_back(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations say: number and digest of their turns, and
    length and digest of the text trained on, escapes removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = template.parse(formatted)
                trained = "".join(template.unescape(formatted[s["start"] : s["end"]]) for s in spans)
                rows.append((conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), digest(trained), len(formatted)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    result = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(run, result)
