"""Finding licence texts in documents by an exact set-similarity join with templates.

Documents are cut into overlapping blocks of words, so that every stretch as
long as the longest template lies inside one block. The join finds every
block that holds at least a template's share of distinct words: tokens are
ordered from rare to frequent over the whole corpus, and a block is compared
with a template only if it holds one of the template's first few tokens
(prefix filter), is long enough (length filter), and can still reach the
share after the prefix token it matched (positional filter).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """``share``: of the distinct words a block must hold; at 1 the words must also stand consecutively."""

    label: str
    text: str
    share: float = 1.0


PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Opening sentences of common licences.
NOTICES = (
    Template("mit-text", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", 0.8),
    Template("bsd-text", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", 0.8),
    Template("apache-text", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", 0.8),
    Template("gpl-text", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", 0.8),
    Template("mpl-text", "This Source Code Form is subject to the terms of the Mozilla Public License", 0.8),
)

# Words are runs of 0-9, a-z (A-Z count as a-z) and all characters beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

MATCHES = "array<struct<label: string, start: long, stop: long, share: double, verbatim: boolean>>"
_MATCHES = pa.list_(
    pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("share", pa.float64()), ("verbatim", pa.bool_())])
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _counts(vocabulary: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(filter(vocabulary.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"token": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    return run


class _Index:
    """Templates by their prefix tokens."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int]) -> None:
        self.templates = [(t, words_of(t.text)) for t in templates]
        self.block = max(len(words) for _, words in self.templates)
        self.sets, self.needed = [], []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (template, words) in enumerate(self.templates):
            tokens = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = ceil(template.share * len(tokens) - 1e-9)
            self.sets.append(set(tokens))
            self.needed.append(needed)
            for position, token in enumerate(tokens[: len(tokens) - needed + 1]):
                self.prefixes[token].append((k, len(tokens) - position))

    def matches(self, words: list[bytes]) -> list[dict]:
        hits = [i for i, word in enumerate(words) if word in self.prefixes]
        if not hits:
            return []
        found: dict[tuple[int, int], dict] = {}
        # Block b holds the words from b * size up to (b + 2) * size.
        size, blocks = self.block, defaultdict(set)
        for i in hits:
            for block in {i // size, max(i // size - 1, 0)}:
                blocks[block].add(words[i])
        for block, tokens in sorted(blocks.items()):
            start = block * size
            part = words[start : start + 2 * size]
            held = set(part)
            candidates = {k for token in tokens for k, left in self.prefixes[token] if left >= self.needed[k] <= len(held)}
            for k in sorted(candidates):
                common = len(held & self.sets[k])
                if common < self.needed[k]:
                    continue
                template, pattern = self.templates[k]
                if template.share == 1:
                    n = len(pattern)
                    for i in range(len(part) - n + 1):
                        if part[i] == pattern[0] and part[i : i + n] == pattern:
                            found[k, start + i] = {"label": template.label, "start": start + i, "stop": start + i + n, "share": 1.0, "verbatim": True}
                else:
                    at = [i for i, word in enumerate(part) if word in self.sets[k]]
                    found[k, start] = {
                        "label": template.label, "start": start + at[0], "stop": start + at[-1] + 1,
                        "share": common / len(self.sets[k]), "verbatim": False,
                    }
        return sorted(found.values(), key=lambda m: (m["start"], m["label"]))


def license_blocks(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, matches.

    ``matches`` lists every place of a phrase (share 1) and every block that
    holds a notice's share of words, with word positions from 0. Null and
    empty texts have no words and no matches. ``templates`` is a short fixed
    list that each task holds; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vocabulary = frozenset(word for t in templates for word in words_of(t.text))
    counted = texts.select("text").mapInArrow(_counts(vocabulary), "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # At most one row for each word of the templates.
    index = _Index(templates, {bytes(row.token): row.n for row in counted.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, matches = [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                sizes.append(len(words))
                matches.append(index.matches(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(matches, _MATCHES)], ["doc_id", "n_words", "matches"]
            )

    return texts.mapInArrow(run, f"doc_id long, n_words long, matches {MATCHES}")
