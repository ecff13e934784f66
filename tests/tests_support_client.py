"""A stand-in key-value client for tests: records each pipelined HSET as a JSON line.

It runs inside Spark's Python workers, so it writes to files instead of shared memory.
"""

from __future__ import annotations

import json
import os
import time
import uuid


class _Pipeline:
    def __init__(self, path: str):
        self._path = path
        self._ops: list[dict] = []

    def delete(self, key):
        self._ops.append({"op": "delete", "key": key})

    def hset(self, key, mapping):
        self._ops.append({"op": "hset", "key": key, "mapping": mapping})

    def execute(self):
        with open(self._path, "a") as fh:
            for op in self._ops:
                if op["op"] == "hset":
                    fh.write(json.dumps(op) + "\n")
        self._ops = []


class FileClient:
    def __init__(self, folder: str):
        self._path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def pipeline(self):
        return _Pipeline(self._path)


class SortedSetClient:
    """A stand-in for a store of sorted sets: each execution adds a file of operations, which are
    put together when the sets are read."""

    def __init__(self, folder: str):
        self._folder = folder
        self._ops: list[list] = []

    def pipeline(self) -> SortedSetClient:
        return SortedSetClient(self._folder)

    def _add(self, *op) -> SortedSetClient:
        self._ops.append(list(op))
        return self

    def zadd(self, name, mapping, lt):
        return self._add("zadd", name, mapping)

    def rename(self, old, new):
        return self._add("rename", old, new)

    def delete(self, name):
        return self._add("delete", name, None)

    def execute(self):
        with open(os.path.join(self._folder, f"{time.time_ns():020}-{uuid.uuid4().hex}.ops"), "w") as out:
            json.dump(self._ops, out)
        self._ops = []

    def exists(self, name) -> bool:
        return name in self.lists()

    def lists(self) -> dict[str, list[str]]:
        sets: dict[str, dict[str, int]] = {}
        for file in sorted(f for f in os.listdir(self._folder) if f.endswith(".ops")):
            with open(os.path.join(self._folder, file)) as ops:
                for op, name, value in json.load(ops):
                    if op == "zadd":
                        held = sets.setdefault(name, {})
                        held.update({k: min(v, held.get(k, v)) for k, v in value.items()})
                    elif op == "rename":
                        sets[value] = sets.pop(name)
                    else:
                        sets.pop(name, None)
        return {name: sorted(held, key=held.get) for name, held in sets.items()}
