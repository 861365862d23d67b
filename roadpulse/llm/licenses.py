"""Find licence notices in documents.

The word sequences of all licence templates are held in one suffix automaton.
Streaming a document through it gives, for every word, the longest run ending
there that stands in some template (the matching statistics). Long runs are
chained, template by template, into the stretch of the document that the
template covers, so a notice is found even with words changed or left out. A second
automaton holds whole licence texts, of which a quoted clause is enough.
"""

from __future__ import annotations

from collections import defaultdict
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.texts import free_name, letter_words, read_table, row_function

#: Phrases that name a licence wherever they stand, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices in their usual wording, and the label that each stands for.
TEMPLATES = [
    ("mit", "released under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction"),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal"),
    ("reserved", "all rights reserved"),
]

#: The terms that a Creative Commons licence may add to attribution, short and in full.
CC_TERMS = {
    "": "", "-sa": "-ShareAlike", "-nd": "-NoDerivatives", "-nc": "-NonCommercial",
    "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives",
}
for _short, _full in CC_TERMS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES.append((f"cc-by{_short}", f"licensed under CC BY{_short} {_version}"))
        for _spelt in dict.fromkeys([  # older versions spell the terms in other ways
            _full, _full.replace("NoDerivatives", "NoDerivs"),
            _full.replace("ShareAlike", "Share Alike").replace("NoDerivatives", "No Derivative Works"),
        ]):
            TEMPLATES.append(
                (f"cc-by{_short}", f"This work is licensed under a Creative Commons Attribution{_spelt} {_version}")
            )

#: Words that make another licence of a notice, so no chain passes over them.
TERMS = frozenset(
    b"nc sa nd noncommercial commercial sharealike share alike noderivatives noderivs derivatives derivative derivs".split()
)

#: Whole licence texts in ``license_texts`` and their labels.
FULL_TEXTS = {
    "mit": "mit", "bsd-3-clause": "bsd", "isc": "isc", "apache-2.0": "apache", "gpl-2": "gpl", "gpl-3": "gpl",
    "lgpl-2.1": "lgpl", "lgpl-3": "lgpl", "mpl-2.0": "mpl", "cc0-1.0": "cc0",
}

MIN_MATCH = 3
#: Words of a document that may stand between two matches of one chain.
MAX_GAP = 8
MIN_COVERAGE = 0.9
#: A stretch quotes a full text if it shares this many words with it, and this share of its own words.
MIN_QUOTED = 20
MIN_QUOTED_SHARE = 0.8
#: Shorter matches with full texts are turns of phrase.
MIN_QUOTED_MATCH = 5


class TemplateAutomaton:
    """A generalised suffix automaton over the words of ``templates``.

    ``next`` holds the transitions of each state, ``longest`` the length of its
    longest string and ``link`` the state of its longest suffix that lies in
    another state. ``ends`` tells where its strings end: template -> word.
    """

    def __init__(self, templates: list[list[bytes]], phrases: dict[tuple[bytes, ...], str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.longest, self.link = [0], [-1]
        self.ends: list[dict[int, int]] = [{}]
        self.templates = templates
        for number, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, at)
        order = sorted(range(1, len(self.next)), key=lambda s: -self.longest[s])
        for state in order:  # what ends here ends there too
            for number, at in self.ends[state].items():
                known = self.ends[self.link[state]]
                known[number] = min(at, known.get(number, at))
        named = defaultdict(list)
        for phrase, label in phrases.items():
            state = 0
            for word in phrase:
                state = self.next[state][word]
            named[state].append((len(phrase), label))
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in reversed(order):
            self.phrases[state] = named[state] + self.phrases[self.link[state]]

    def _add(self, transitions: dict, longest: int, link: int) -> int:
        self.next.append(transitions)
        self.longest.append(longest)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Part the strings of ``target`` that continue ``state`` by ``word`` from longer ones."""
        copy = self._add(dict(self.next[target]), self.longest[state] + 1, self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            target = self.next[last][word]
            return target if self.longest[target] == self.longest[last] + 1 else self._split(last, word, target)
        new, state = self._add({}, self.longest[last] + 1, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.longest[target] == self.longest[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def scan(self, words: list[bytes]):
        """The matches of at least ``MIN_MATCH`` words that cannot be made longer, and the phrases.

        Matches are (word after the last, length, state); phrases are (first word, label).
        """
        matches, places = [], []
        state = length = 0
        known = self.next[0]
        for at, word in enumerate(words):
            if word not in known:
                if length >= MIN_MATCH:
                    matches.append((at, length, state))
                state = length = 0
                continue
            if word not in self.next[state]:
                if length >= MIN_MATCH:
                    matches.append((at, length, state))
                while word not in self.next[state]:
                    state = self.link[state]
                length = self.longest[state]
            state = self.next[state][word]
            length += 1
            for size, label in self.phrases[state]:
                if size <= length:
                    places.append((at + 1 - size, label))
        if length >= MIN_MATCH:
            matches.append((len(words), length, state))
        return matches, places

    def chains(self, matches, words: list[bytes]) -> list[tuple[int, int, int, int]]:
        """Best chain of each stretch of ``words``: (template, first word, word after the last, words covered).

        A chain passes over no word of ``TERMS``, neither in the text nor in the template.
        """
        found, open_chains = [], {}
        for until, length, state in matches:
            for number, end in self.ends[state].items():
                first, start = until - length, end + 1 - length
                chain = open_chains.get(number)
                if (
                    chain and first - chain[1] <= MAX_GAP and end >= chain[2]
                    and TERMS.isdisjoint(words[chain[1] : first])
                    and TERMS.isdisjoint(self.templates[number][chain[2] : start])
                ):
                    new = min(length, end + 1 - chain[2], until - chain[1])
                    open_chains[number] = (chain[0], until, end + 1, chain[3] + new)
                else:
                    if chain:
                        found.append((number, *chain))
                    open_chains[number] = (first, until, end + 1, length)
        found += [(number, *chain) for number, chain in open_chains.items()]
        return [(n, first, until, covered) for n, first, until, _, covered in found]


def _quotes(automaton: TemplateAutomaton, words: list[bytes]) -> list[tuple[int, int, int, int]]:
    """Chains that quote a full text; where several overlap, those that cover most."""
    matches = [m for m in automaton.scan(words)[0] if m[1] >= MIN_QUOTED_MATCH]
    found = [
        c for c in automaton.chains(matches, words)
        if c[3] >= MIN_QUOTED and c[3] >= MIN_QUOTED_SHARE * (c[2] - c[1])
    ]
    best: list[tuple[int, int, int, int]] = []
    for c in sorted(found, key=lambda c: -c[3]):
        if all(c[3] == b[3] or c[2] <= b[1] or b[2] <= c[1] for b in best):
            best.append(c)
    return best


def find_licenses(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and the struct ``license`` (``license_`` if that name is taken).

    Its fields: ``n_words``; ``places``, each place of a phrase of ``PHRASES`` as
    (first word, label); ``spans``, the stretches that cover at least
    ``MIN_COVERAGE`` of a template or quote a full text, as (label, first word, word
    after the last, share covered); and ``score``, the largest share of a template that any
    stretch covers. Case of A-Z and punctuation do not matter. A null text has no
    words.
    """
    phrases = {tuple(letter_words(p.encode())): label for p, label in PHRASES.items()}
    templates = [(label, letter_words(t.encode())) for label, t in TEMPLATES]
    templates += [(label, list(p)) for p, label in phrases.items()]
    labels = [label for label, _ in templates]
    folder = files("roadpulse.llm") / "license_texts"
    full = [letter_words((folder / f"{name}.txt").read_bytes()) for name in FULL_TEXTS]
    full_labels = list(FULL_TEXTS.values())
    automata = docs.sparkSession.sparkContext.broadcast(
        (TemplateAutomaton([t for _, t in templates], phrases), TemplateAutomaton(full, {}))
    )

    def find(text: bytes | None) -> dict:
        words = letter_words(text)
        notices, texts = automata.value
        matches, places = notices.scan(words)
        spans = [(labels[n], a, b, c / len(notices.templates[n])) for n, a, b, c in notices.chains(matches, words)]
        quotes = [(full_labels[n], a, b, c / len(texts.templates[n])) for n, a, b, c in _quotes(texts, words)]
        return {
            "n_words": len(words),
            "places": [{"first": first, "label": label} for first, label in sorted(places)],
            "spans": [
                {"label": label, "first": first, "until": until, "covered": covered}
                for label, first, until, covered in [*(s for s in spans if s[3] >= MIN_COVERAGE), *quotes]
            ],
            "score": 1.0 if places else min(1.0, max((c for *_, c in spans + quotes), default=0.0)),
        }

    schema = (
        "struct<n_words:bigint,places:array<struct<first:bigint,label:string>>,"
        "spans:array<struct<label:string,first:bigint,until:bigint,covered:double>>,score:double>"
    )
    return docs.withColumn(free_name(docs, "license"), row_function(schema, find)(F.col("text").cast("binary")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every stored document."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    places, spans = F.col("license.places"), F.col("license.spans")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id",
        "license.n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places["first"]).alias("first_word"),
        F.array_max(places["first"]).alias("last_word"),
        joined(places["label"]).alias("base_labels"),
        joined(F.concat(places["label"], spans["label"])).alias("labels"),
        "license.score",
    )
