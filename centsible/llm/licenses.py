"""Licence notices in documents: a trained paragraph classifier, confirmed against templates.

Notices are often wrapped over several lines, with comment marks in front. So the
lines of a paragraph are read as one run of words, and the place that holds a
template is classified, however many lines it takes.

A multinomial logistic regression over the word n-grams of public licence
notices names a paragraph's family. It learns from variants of the templates
below and, for the class "unknown", from a bounded sample of the corpus's own
paragraphs. Its temperature is calibrated on variants kept out of training, so a
probability can be held against a threshold. A prediction counts only if the
paragraph also contains enough of the family's template. Prose about a licence ("the browser was
released under the MIT License in 1998") uses the words of short notices too. So a
short notice has to open its sentence, or follow a subject that is the text at hand ("this file is").
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.llm.staging import lowest_hashes, read_table

# Short public notices and opening sentences of common licence families.
TEMPLATES = {
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nd": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "cc-by-nc-nd": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "cc-by-nc-sa": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "gpl": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
    ],
}
UNKNOWN = "unknown"
FAMILIES = [*TEMPLATES, UNKNOWN]
WORD = re.compile(r"[a-z0-9]+")
SPDX = re.compile(r"spdx-license-identifier:\s*([a-z-]*[a-z])[a-z0-9.+-]*")
COMMENT_WORDS = {"rem", "dnl"}  # comment marks made of letters
# Bare titles, as they head a licence text or stand alone in a file of that name. They count as a line of their own.
TITLES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "mozilla public license": "mpl",
}
TITLE = re.compile(r"(?:the )?(" + "|".join(TITLES) + r")(?: (?:version |v )?\d+(?: \d+)?)?")
SHORT = 14  # words of a template that prose may hold by chance; longer ones are legal text
SENTENCE_END = re.compile(r"[.!?:;][\"')]*\s+(?=\W*[A-Z])")
# What stands before a short notice that speaks of the text at hand.
OWN_SUBJECT = re.compile(
    r"(?:.* )?(?:this|these|all|copyright|license|licence|spdx)\b.*|(?:the |our )?(?:\w+ )?(?:code|software|project|package|library|text|documentation|content|contents|data) (?:is|are)"
)
SAMPLE = 3000  # paragraphs of the corpus that the class "unknown" is learnt from, at most


def words_of(text: str) -> list[str]:
    """The words of a text in lower case. An SPDX identifier is one word, without its version: its parts say little alone."""
    text = text.lower()
    if "spdx-" in text:
        text = SPDX.sub(lambda m: "spdx spdx" + m[1].replace("-", ""), text)
    return WORD.findall(text)


def grams(words: list[str]) -> set[str]:
    """Word n-grams of one to three words."""
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


class LicenseModel:
    """Weights of each template n-gram for each family."""

    def __init__(self, unknown: list[str], seed: int = 7, copies: int = 40, steps: int = 300):
        rng = np.random.default_rng(seed)
        self.templates = {f: [grams(words_of(t)) for t in own] for f, own in TEMPLATES.items()}
        self.sizes = {f: [len(words_of(t)) for t in own] for f, own in TEMPLATES.items()}
        names = sorted({g for own in self.templates.values() for t in own for g in t}.union(*(grams(t.split()) for t in TITLES)))
        self.at = {g: i for i, g in enumerate(names)}
        self.words = {g for g in names if " " not in g}
        plain = [words_of(p) for p in unknown]
        filler = [w for p in plain for w in p] or ["text"]
        rows = [(p, len(FAMILIES) - 1) for p in plain]
        for label, own in enumerate(TEMPLATES.values()):
            for words in (words_of(t) for t in own):
                for _ in range(copies):  # a few words lost, foreign words around
                    kept = [w for w in words if rng.random() > 0.08]
                    around = [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, 12))]
                    cut = int(rng.integers(0, len(around) + 1))
                    rows.append((around[:cut] + kept + around[cut:], label))
                # Scraps of a notice are no notice.
                rows += [([words[i] for i in rng.integers(0, len(words), 2)], len(FAMILIES) - 1) for _ in range(copies // 4)]
        rows += [(title.split(), FAMILIES.index(family)) for title, family in TITLES.items() for _ in range(copies)]
        x = np.stack([self.row(words) for words, _ in rows])
        y = np.eye(len(FAMILIES), dtype=np.float32)[[label for _, label in rows]]
        kept_out = rng.random(len(rows)) < 0.2
        self.weights = np.zeros((x.shape[1], len(FAMILIES)), np.float32)
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            error = self.softmax(x[~kept_out] @ self.weights) - y[~kept_out]
            speed = 0.9 * speed - 1.0 * (x[~kept_out].T @ error / len(error) + 1e-5 * self.weights)
            self.weights += speed
        logits = x[kept_out] @ self.weights
        loss = {t: -np.log((self.softmax(logits / t) * y[kept_out]).sum(axis=1) + 1e-9).mean() for t in np.geomspace(0.25, 8, 21)}
        self.weights /= min(loss, key=loss.get)  # the temperature that predicts the kept-out variants best

    @staticmethod
    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def row(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(self.at) + 1, np.float32)
        out[[self.at[g] for g in grams(words) if g in self.at]] = 1
        out[-1] = 1
        return out

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """(family, probability, share of the template found), or None if it shares no two words with a template."""
        words = words_of(paragraph)
        if len(self.words.intersection(words)) < 2:
            return None
        found = [g for g in grams(words) if g in self.at]
        if not any(" " in g for g in found):
            return None
        p = self.softmax((self.weights[[self.at[g] for g in found]].sum(axis=0) + self.weights[-1])[None, :])[0]
        family = FAMILIES[int(p.argmax())]
        match = max((len(t.intersection(found)) / len(t) for t in self.templates.get(family, ())), default=0.0)
        return family, float(p.max()), match

    def is_mention(self, passage: str, family: str, confirm: float) -> bool:
        """Whether a passage only speaks of a licence: each sentence that holds a short template has another subject."""
        mentioned = False
        for sentence in SENTENCE_END.split(passage):
            words = words_of(sentence)
            found = [(i, g) for i in range(len(words)) for n in (1, 2, 3) if i + n <= len(words) and (g := " ".join(words[i : i + n])) in self.at]
            for template, size in zip(self.templates[family], self.sizes[family]):
                for _, first, _ in template_places(found, template, confirm):
                    before = " ".join(w for w in words[:first] if w not in COMMENT_WORDS)
                    if size > SHORT or not before or OWN_SUBJECT.fullmatch(before):
                        return False
                    mentioned = True
        return mentioned

    def notices(self, text: str, threshold: float, confirm: float) -> list[tuple[int, int, str, float, float]]:
        """(start, length, family, probability, share of the template found) of each notice in a text, by start."""
        out = []
        for lines in paragraphs(text):
            for at, line, own in lines:
                if len(own) <= 9 and (title := TITLE.fullmatch(" ".join(own))):
                    hit = self.classify(title[1])
                    if hit and hit[0] == TITLES[title[1]] and hit[1] >= threshold:
                        out.append((at, len(line), *hit[:2], 1.0))
            words = [w for _, _, own in lines for w in own]
            found = []  # template n-grams with the place of their first word
            for i, word in enumerate(words):
                if word in self.words:
                    for n in (1, 2, 3):
                        gram = " ".join(words[i : i + n])
                        if i + n > len(words) or gram not in self.at:
                            break
                        found.append((i, gram))
            here = {g for _, g in found}
            likely = [t for own in self.templates.values() for t in own if len(t & here) / len(t) >= confirm]
            if not likely:  # then no part of the paragraph holds enough of a template
                continue

            def accept(passage: str, hit: tuple[str, float, float] | None) -> bool:
                sure = hit is not None and hit[0] != UNKNOWN and hit[1] >= threshold and hit[2] >= confirm
                return sure and not self.is_mention(passage, hit[0], confirm)

            single = {k: hit for k, (_, line, _) in enumerate(lines) if accept(line, hit := self.classify(line))}
            line_of = [k for k, (_, _, own) in enumerate(lines) for _ in own]
            taken = bytearray(len(words))
            # The fullest template has its words first, so part of a notice doesn't count as another one.
            for _, a, b in sorted((s for t in likely for s in template_places(found, t, confirm)), key=lambda s: (-s[0], s[1] - s[2], s[1])):
                if any(taken[a:b]):
                    continue
                taken[a:b] = b"\1" * (b - a)
                first, last = line_of[a], line_of[b - 1]
                passage = "\n".join(line for _, line, _ in lines[first : last + 1])
                if first < last and accept(passage, hit := self.classify(" ".join(words[a:b]))):
                    for k in range(first, last + 1):
                        if k in single and (single[k][0] == hit[0] or single[k][2] < hit[2]):
                            del single[k]
                    out.append((lines[first][0], lines[last][0] + len(lines[last][1]) - lines[first][0], *hit))
            out += [(lines[k][0], len(lines[k][1]), *hit) for k, hit in single.items()]
        return sorted(out)


def template_places(found: list[tuple[int, str]], template: set[str], least: float) -> Iterator[tuple[float, int, int]]:
    """(share, first word, end) of each stretch of words with at least ``least`` of a template's n-grams.

    A stretch is as full, then as short, as it can be, and at most about three times as long as the template.
    """
    own = [(at, g) for at, g in found if g in template]
    inside, first, end, best = Counter(), 0, 0, None
    for at, gram in own:
        if best and at >= best[1] + len(template):
            yield best
            while own[first][0] < min(best[2], at):
                inside[own[first][1]] -= 1
                first += 1
            best = None
        inside[gram] += 1
        while own[first][0] <= at - len(template) or inside[own[first][1]] > 1:
            inside[own[first][1]] -= 1
            first += 1
        end = max(end, at + gram.count(" ") + 1)
        share = sum(n > 0 for n in inside.values()) / len(template)
        if share >= least and (best is None or share > best[0]):
            best = share, own[first][0], end
    if best:
        yield best


def paragraphs(text: str) -> Iterator[list[tuple[int, str, list[str]]]]:
    """The paragraphs of a text: (character offset, line, its words) of neighbouring lines that have words.

    Comment marks are no words, so a line with nothing else ends a paragraph.
    """
    at, lines = 0, []
    for line in text.split("\n"):
        words = words_of(line)
        if words and words[0] in COMMENT_WORDS:
            del words[0]
        if words:
            lines.append((at, line, words))
        elif lines:
            yield lines
            lines = []
        at += len(line) + 1
    if lines:
        yield lines


def unknown_sample(docs: DataFrame, most: int = SAMPLE) -> list[str]:
    """One paragraph of each of ``most`` documents, without those that speak of rights; the same at every run."""
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.lower(x).rlike("licen[cs]|copyright|rights|permission|public domain|spdx") & (F.length(x) < 2000))
    order = F.xxhash64("doc_id", F.lit("licence"))
    nth = F.when(F.size(lines) > 0, F.pmod(F.xxhash64("doc_id"), F.size(lines)) + 1).cast("int")
    picked = lowest_hashes(docs, order, most, docs.count()).select("doc_id", F.element_at(lines, nth).alias("line"))
    rows = picked.where("line IS NOT NULL").orderBy(order, "line").limit(most)
    return [r["line"] for r in rows.select("line").collect()]


def find_licenses(docs: DataFrame, threshold: float = 0.7, confirm: float = 0.6) -> DataFrame:
    """Licence notices in every whole text, one row per document.

    Returns doc_id, licenses (the families found, sorted, without repeats) and
    notices: start and length in characters of the lines that hold each, its family,
    probability and template_match (share of the template's n-grams present). A
    notice below ``threshold`` is unknown, one below ``confirm`` unconfirmed;
    neither is reported.

    A document without notices, and a null or empty text, has empty lists. Repeated rows are
    scanned each. An empty table gives no rows.
    """
    model = LicenseModel(unknown_sample(docs))
    notice = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("template_match", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                hits = model.notices(text or "", threshold, confirm)
                found.append([dict(zip(("start", "length", "family", "probability", "template_match"), hit)) for hit in hits])
            families = [sorted({n["family"] for n in own}) for own in found]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(families, pa.list_(pa.string())), pa.array(found, pa.list_(notice))], names=["doc_id", "licenses", "notices"]
            )

    fields = "start int, length int, family string, probability double, template_match double"
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, f"doc_id long, licenses array<string>, notices array<struct<{fields}>>")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of the whole corpus."""
    return find_licenses(read_table(spark, folder, "documents"))
