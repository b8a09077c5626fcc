"""Synthetic JSON documents that retain the source text of each value.

The tests derive expected results from these trees directly, without parsing any text.
"""

import json
import random
from dataclasses import dataclass, field

KEYS = [
    "a",
    "A",
    "b",
    "c",
    "a.b",
    "x y",
    "",
    "größe",
    "𝔷",
    "～",
    "q\"'",
    "~/",
    "back\\slash",
    "?",
]
STRINGS = [
    "",
    "x",
    "12",
    "null",
    '{"a":1}',
    "[",
    "}],",
    '\\"',
    "a\nb",
    "é𝔷",
    " pad ",
    "0",
]
STRINGS += [": 1.50,", "\\"]
NUMBERS = [
    "0",
    "-0",
    "7",
    "-25",
    "1.50",
    "5.0",
    "2e3",
    "1E-2",
    "1e999",
    "9" * 20,
    "1" * 45,
]


@dataclass
class Node:
    """A JSON value with its type, source text, string value and children by key or index."""

    kind: str
    source: str
    text: str | None
    children: dict = field(default_factory=dict)

    def get(self, *keys: str) -> "Node":
        """Return the node at the given path of object keys, or :data:`ABSENT` if missing."""
        node = self
        for key in keys:
            node = node.members.get(key, ABSENT)
        return node

    @property
    def members(self) -> dict:
        return self.children if self.kind == "object" else {}


ABSENT = Node("absent", "", None)


def random_node(rng: random.Random, depth: int, kind: str | None = None) -> Node:
    def pad(text: str) -> str:
        return rng.choice(["", "", " ", "\t "]) + text + rng.choice(["", "", " "])

    def quote(text: str) -> str:
        return json.dumps(text, ensure_ascii=rng.random() < 0.5)

    containers = ["object", "object", "object", "array"] if depth else []
    kind = kind or rng.choice(
        ["string", "string", "number", "boolean", "null", *containers]
    )
    if kind == "string":
        text = rng.choice(STRINGS)
        return Node(kind, quote(text), text)
    if kind == "null":
        return Node(kind, "null", None)
    if kind in ("number", "boolean"):
        text = rng.choice(NUMBERS if kind == "number" else ["true", "false"])
        return Node(kind, text, text)
    if kind == "array":
        children = {i: random_node(rng, depth - 1) for i in range(rng.randint(0, 3))}
        source = "[" + pad(",".join(pad(c.source) for c in children.values())) + "]"
    else:
        keys = dict.fromkeys(rng.choices(KEYS[:4] * 4 + KEYS, k=rng.randint(0, 5)))
        children = {key: random_node(rng, depth - 1) for key in keys}
        pairs = [pad(quote(key)) + ":" + pad(c.source) for key, c in children.items()]
        source = "{" + pad(",".join(pairs)) + "}"
    return Node(kind, source, source, children)


# Synthetic, deliberately invalid lines. None is a single complete JSON object.
MALFORMED_JSON = [
    '{"a":{"b":"x"}',
    '{"a":{"b":"x"},"c":',
    '{"a":"x"} trailing',
    '{"a":"x"}{"a":"y"}',
    '{"a":"x"},{"a":"y"}',
    '{"a":"x"},"b":1',
    '{"a":"x"}]',
    '{"a":"x"},0]',
    '{"a":"x"}}',
    '{"a":"x",}',
    "{'a':'x'}",
    '{a:"x"}',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":01.5}',
    '{"a":1.}',
    '{"a":1.5.2}',
    '{1.5:"x"}',
    '{"a":"raw\ttab"}',
    '{"a":"x"} // note',
    '[{"a":"x"}]',
    "[]",
    '"text"',
    "null",
    "plain text",
    "\t",
]
