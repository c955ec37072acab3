"""Licence notices in documents, found through a positional index of rare words.

The index lists where each word stands in each licence template. Every template
whose key phrase may stand in a document is looked up by its own rarest words
there, by their frequency in all documents; words that agree on where the
template would begin make a match, which counts if the key phrase stands there
in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm.common import per_text
from omnibus.sources.tables import read_table

#: Phrases that give a label wherever their words follow one another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, key phrase and wording of common notices and licences.
TEMPLATES = [
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("gpl-3", "general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    # Whole licence texts, or the notice that a longer licence asks for.
    ("agpl", "affero general public license",
     "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache", "apache license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
     "license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable "
     "law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties "
     "or conditions of any kind either express or implied see the license for the specific language governing permissions "
     "and limitations under the license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met 1 redistributions of source code must retain the above copyright notice this list of "
     "conditions and the following disclaimer 2 redistributions in binary form must reproduce the above copyright notice "
     "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
     "distribution"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies the software is provided as "
     "is and the author disclaims all warranties with regard to this software including all implied warranties of "
     "merchantability and fitness in no event shall the author be liable for any special direct indirect or consequential "
     "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
     "negligence or other tortious action arising out of or in connection with the use or performance of this software"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the rights "
     "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to "
     "whom the software is furnished to do so subject to the following conditions the above copyright notice and this "
     "permission notice shall be included in all copies or substantial portions of the software the software is provided as "
     "is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
     "fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for "
     "any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in "
     "connection with the software or the use or other dealings in the software"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
     "compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial "
     "or non commercial and by any means"),
    ("zlib", "altered source versions must be plainly marked as such",
     "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it "
     "and redistribute it freely subject to the following restrictions 1 the origin of this software must not be "
     "misrepresented you must not claim that you wrote the original software if you use this software in a product an "
     "acknowledgment in the product documentation would be appreciated but is not required 2 altered source versions must be "
     "plainly marked as such and must not be misrepresented as being the original software 3 this notice may not be removed "
     "or altered from any source distribution"),
]
#: Rarest words that each template is looked up by, besides two of its key phrase.
LOOKUPS = 8
#: ASCII letters in lower case, digits and every byte above ASCII; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SPLIT = [(label, key.encode().split(), text.encode().split()) for label, key, text in TEMPLATES]
VOCABULARY = frozenset(w for _, _, text in SPLIT for w in text)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def phrase_places(words: list[bytes], present: set[bytes], phrase: list[bytes]) -> list[int]:
    """Where ``phrase`` begins in ``words``."""
    if not present.issuperset(phrase):
        return []
    return [i for i, w in enumerate(words) if w == phrase[0] and words[i:i + len(phrase)] == phrase]


def match_templates(words: list[bytes], present: set[bytes], rarity: dict[bytes, float]) -> dict[str, float]:
    """Label to the best share of a template's words found at their places."""
    rarest = lambda some: sorted(some, key=lambda w: (-rarity.get(w, 0.0), w))
    postings: dict[bytes, list[tuple[int, int]]] = {}
    for t, (_, key, text) in enumerate(SPLIT):
        if present.issuperset(key):
            rare = {*rarest(set(key))[:2], *rarest(present.intersection(text))[:LOOKUPS]}
            for at, w in enumerate(text):
                if w in rare:
                    postings.setdefault(w, []).append((t, at))
    if not postings:
        return {}
    votes = Counter((t, i - at) for i, w in enumerate(words) if w in postings for t, at in postings[w])
    found: dict[str, float] = {}
    for (t, start), n in votes.items():
        label, key, text = SPLIT[t]
        if n < 2 or found.get(label) == 1.0:
            continue
        near = words[max(0, start - 2):max(0, start) + len(text) + 2]
        if phrase_places(near, set(near), key):
            share = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(text)) / len(text)
            found[label] = max(share, found.get(label, 0.0))
    return found


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            count.update(VOCABULARY.intersection(words_of(text.as_py())))
            count[b""] += 1
    yield pa.RecordBatch.from_arrays([pa.array(count, pa.binary()), pa.array(count.values(), pa.int64())], ["word", "n"])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: words, phrase places, labels and the best match's score.

    Whole texts are read. A null or empty text has no word and no label. The
    score is 1 if a phrase of ``PHRASES`` occurs, else the best template match.
    """
    raw = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = {bytes(r.word): r.n for r in raw.mapInArrow(_documents_with, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop(b"", 0)
    rarity = {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in VOCABULARY}

    def build():
        phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]

        def one(data: bytes):
            words = words_of(data)
            present = set(words)
            places = [(at, label) for phrase, label in phrases for at in phrase_places(words, present, phrase)]
            base, matched = {label for _, label in places}, match_templates(words, present, rarity)
            starts = [at for at, _ in places]
            return {"n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | matched.keys())),
                    "score": 1.0 if base else max(matched.values(), default=0.0)}
        return one

    kind = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.withColumn("licenses", per_text(build, f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")(F.col(text)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan(read_table(spark, folder, "documents", "doc_id", "text")).select("doc_id", "licenses.*")
