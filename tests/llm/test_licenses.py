import re

from omnibus.llm import licenses


def test_phrases_match_a_regular_expression(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = licenses.document_licenses(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert ("mit" in r.labels.split(",")) == ("mit license" in " ".join(words))


def test_templates_and_odd_texts(spark):
    texts = {"Licensed under the Apache License, Version 2.0.": "apache", "under a licence by Apache": "", "": "", None: "",
             "Permission is hereby granted, free of charge, to a person": "mit", "license " * 5000: "", "GNU Lesser General Public License": "gpl,lgpl"}
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, licenses int")
    assert {r.text: r.licenses.labels for r in licenses.scan(docs).collect()} == texts
    assert licenses.scan(docs.limit(0)).count() == 0


def test_whole_licences_score_by_their_wording(spark):
    whole = {label: text for label, _, text in licenses.TEMPLATES if len(text.split()) > 40}
    assert {"isc", "mit", "bsd", "unlicense", "zlib"} <= set(whole)
    changed = {label: text.replace(" software ", " program ", 3) for label, text in whole.items()}
    rows = [(label, f"Some header. {text}. Some footer.", n) for n, texts in enumerate((whole, changed)) for label, text in texts.items()]
    got = {(r.label, r.n): r.licenses for r in licenses.scan(spark.createDataFrame(rows, "label string, text string, n int")).collect()}
    assert all(label in got[label, 0].labels.split(",") and got[label, 0].score == 1.0 for label in whole)
    assert all(0.8 < got[label, 1].score < 1.0 for label in ("mit", "zlib") if changed[label] != whole[label])


def test_every_notice_of_a_text_is_found(spark):
    notices = [text for _, _, text in licenses.TEMPLATES]
    texts = {f" {gap} ".join(notices): ",".join(sorted({label for label, _, _ in licenses.TEMPLATES} | {"cc-by", "gpl"})) for gap in (".", "some other words " * 50)}
    bsd, apache, permission, mpl = notices[1], notices[0], notices[7], notices[8]
    texts |= {f"{bsd}. {apache}": "apache,bsd", f"{permission}. {apache}": "apache,mit", f"{mpl}. {permission}": "mit,mpl"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.licenses.labels for r in licenses.scan(docs).collect()} == texts
