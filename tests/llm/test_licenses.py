import random
import re
from pathlib import Path

from corpus import ODD_TEXTS, documents, prose

from placepulse.llm import license_scan


def runs(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def windows(found, size):
    """Sets of runs in which a notice of ``size`` runs is looked for."""
    length = 1 << (size - 1).bit_length()
    step = max(1, length // 2)
    return [set(found[a:a + length + step - 1]) for a in range(0, len(found), step)]


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(1)
    templates = license_scan.notices(spark)
    known = [(r.license, r.notice) for r in templates.collect()]
    texts, expected = list(ODD_TEXTS), {}
    for name, notice in known * 3:
        before, after = prose(rng.random(), rng.randint(0, 70)), prose(rng.random(), rng.randint(0, 70))
        expected[len(texts)] = name
        texts.append(f"{before}\n{notice.upper() if rng.random() < 0.3 else notice} {after}")
    rows = license_scan.scan(documents(spark, texts, license=[0] * len(texts)), templates).collect()
    found = {(r.doc_id, r.license): r.containment for r in rows}
    assert len(found) == len(rows)
    for i, name in expected.items():
        assert found[i, name] == 1.0
    best = {}
    sets = [(name, set(runs(notice))) for name, notice in known]
    for i, text in enumerate(texts):
        inside = runs(text)
        cut = {(len(wanted) - 1).bit_length(): windows(inside, len(wanted)) for _, wanted in sets}
        for name, wanted in sets:
            share = max((len(wanted & window) / len(wanted) for window in cut[(len(wanted) - 1).bit_length()]), default=0)
            best[i, name] = max(best.get((i, name), 0), share)
    assert set(found) == {k for k, share in best.items() if share >= 0.8}


def test_changed_notices_and_empty_tables(spark):
    templates = license_scan.notices(spark)
    notice = next(r.notice for r in templates.collect() if r.license == "BSD").split()
    nearly, half = [*notice], [*notice]
    nearly[0] = "Use"
    half[len(half) // 2] = half[4] = "changed"
    docs = documents(spark, [" ".join(nearly), " ".join(half), None])
    assert [r.doc_id for r in license_scan.scan(docs, templates).collect()] == [0]
    assert license_scan.scan(docs.limit(0), templates).count() == 0
    assert license_scan.scan(docs, templates.limit(0)).count() == 0


def test_only_the_best_license_of_a_place_is_named(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    folder = Path(license_scan.__file__).with_name("license_texts")
    texts = {
        "Licensed under CC BY-SA 4.0.": {"CC-BY-SA-4.0"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": {"CC-BY-NC-SA-4.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        gpl.format("Affero General Public License"): {"AGPL"},
        gpl.format("General Public License") + prose(1, 90) + gpl.format("Affero General Public License"): {"GPL", "AGPL"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        **{f"{prose(2, 30)} {(folder / f'{name}.txt').read_text()} {prose(3, 30)}": {name}
           for name in ("ISC", "MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")},
    }
    found = [set() for _ in texts]
    for r in license_scan.best(documents(spark, list(texts)), license_scan.notices(spark)).collect():
        found[r.doc_id].add(r.license)
    assert found == list(texts.values())
