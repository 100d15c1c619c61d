"""Conversations of many layouts turned into one marked-up training format.

A record's layout is recognised by a fingerprint: a hash of its nested field
paths. The fingerprint selects a declarative mapping that says where turns,
roles and texts are. The turns are then written with control strings around
them. Control strings inside a text are escaped, and reading undoes that.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    Either ``turns`` names a list whose elements have ``role`` and ``text``,
    or ``fields`` gives the role of each field; fields of one role that follow
    each other form one turn. Fields in ``optional`` may be missing.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)  # other names of roles
    fields: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        return [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"] if self.turns else list(self.fields)

    def read(self, record: dict) -> list[Turn]:
        if self.turns:
            said = [(t.get(self.role) or "", t.get(self.text) or "") for t in record[self.turns]]
            return [(self.roles.get(role, role), text) for role, text in said]
        out: list[Turn] = []
        for name, role in self.fields.items():
            if record.get(name):
                if out and out[-1][0] == role:
                    out[-1] = role, f"{out[-1][1]}\n\n{record[name]}"
                else:
                    out.append((role, record[name]))
        return out


MAPPINGS = [
    Mapping(turns="messages", role="role", text="content"),
    Mapping(turns="turns", role="role", text="text"),
    Mapping(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Mapping(fields={"system": "system", "prompt": "user", "completion": "assistant"}, optional=("system",)),
    Mapping(fields={"system": "system", "prompt": "user", "response": "assistant"}, optional=("system",)),
    Mapping(
        fields={"system": "system", "instruction": "user", "input": "user", "output": "assistant"},
        optional=("system", "input"),
    ),
    Mapping(fields={"context": "system", "question": "user", "answer": "assistant"}, optional=("context",)),
]


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves below ``value``; ``[]`` stands for the elements of a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def by_fingerprint(mappings: list[Mapping]) -> dict[str, Mapping]:
    """Each mapping under the fingerprints of all layouts it can read."""
    out = {}
    for mapping in mappings:
        for n in range(len(mapping.optional) + 1):
            for missing in combinations(mapping.optional, n):
                out[fingerprint(set(mapping.paths()) - set(missing))] = mapping
    return out


START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` with a backslash put into every ``<|``, and one more where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def written(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans a model learns from: the assistant's texts.

    A line break in a role would end it early, so it is written as JSON does.
    """
    parts, learned, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escaped(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
        body = escaped(text)
        if role == "assistant":
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), learned


def read(formatted: str) -> Iterator[Turn]:
    """The turns of a formatted conversation, exactly as they were before."""
    for role, text in TURN.findall(formatted):
        yield json.loads(f'"{unescaped(role)}"'), unescaped(text)


def format_conversations(records: DataFrame, record: str = "record", mappings: list[Mapping] = MAPPINGS) -> DataFrame:
    """Add ``formatted`` and ``learned`` (array of ``start``, ``end`` in it) for JSON records of any known layout.

    Fields without a value don't count for the layout, nor do those that no
    mapping reads, such as an id. A record of an unknown
    layout, or none, gets nulls, so it can be counted and mapped later. An
    empty conversation becomes an empty string.
    """
    known = by_fingerprint(mappings)
    used = {path for mapping in mappings for path in mapping.paths()}
    lists = {mapping.turns for mapping in mappings if mapping.turns}

    @F.pandas_udf("struct<formatted: string, learned: array<struct<start: long, end: long>>>")
    def formatted(values: pd.Series) -> pd.DataFrame:
        rows = []
        for value in values:
            fields = json.loads(value) if value else None
            fields = {k: v for k, v in fields.items() if v is not None} if isinstance(fields, dict) else {}
            mapping = known.get(fingerprint(field_paths(fields) & used))
            empty = [v for k, v in fields.items() if k in lists] == [[]]
            rows.append(written(mapping.read(fields)) if mapping else ("", []) if empty else (None, None))
        return pd.DataFrame(rows, columns=["formatted", "learned"])

    return records.withColumn("_out", formatted(record)).select("*", "_out.*").drop("_out")


def records_from_turns(turns: DataFrame) -> DataFrame:
    """One JSON record for each ``conv_id`` of a table with a row for each turn.

    Turns are put in order of ``turn``, then role and text; repeated rows stay.
    Null roles and texts count as empty. A conversation is one training
    example, so its turns must fit in one row.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    ordered = F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text"))))
    said = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(said.alias("turns"))).alias("record"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, and digest what can be read back from the result.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every
    turn), ``loss_chars`` and ``loss_sha256`` (the texts a model learns from),
    ``formatted_chars``. Equal inputs give equal digests, whatever the template.
    """
    out = format_conversations(records_from_turns(turns))

    @F.pandas_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def digests(formatted: pd.Series, learned: pd.Series) -> pd.DataFrame:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        rows = []
        for value, spans in zip(formatted, learned):
            said = list(read(value))
            loss = "".join(unescaped(value[s["start"] : s["end"]]) for s in spans)
            all_turns = "".join(f"{role}\n{text}\n" for role, text in said)
            rows.append((len(said), sha(all_turns), len(loss), sha(loss), len(value)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return out.select("conv_id", digests("formatted", "learned").alias("d")).select("conv_id", "d.*")
