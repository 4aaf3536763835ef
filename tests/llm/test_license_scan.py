import random
import re

from jobtally.llm.license_scan import scan_licenses
from jobtally.llm.license_texts import LICENSES, PASSAGES, REACH

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_notices_and_odd_rows(spark):
    rows = [(1, "Released under the MIT License."), (2, "x " * 500 + "the Apache-License, or a\nGeneral Public License; MIT license!"),
            (3, None), (4, "license mit apache general public"), (5, "Licensed under CC BY-NC 4.0."), (5, "Licensed under CC BY-NC 4.0."),
            (6, "MIT License MIT LICENSE"), (7, "Permission is hereby granted, free of charge, to any person"), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS labels")
    got = scan_licenses(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text in rows:
        words = " ".join(re.findall("[0-9a-z]+", (text or "").lower()))
        starts = [(words[:m.start()].count(" "), label) for name, label in NAMES.items() for m in re.finditer(rf"\b{name}\b", words)]
        r = by_id[doc_id]
        assert (r.n_words, r.n_base) == (len(words.split()), len(starts))
        assert (r.first_word, r.last_word) == ((min(starts)[0], max(starts)[0]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in starts}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert by_id[1].score == 1 and by_id[5].labels == "cc-by-nc" and by_id[7].labels == "mit" and by_id[4].score == 0


def plain(text):
    """Expected labels by brute force."""
    words = re.findall("[0-9a-z]+", text.lower())
    places = {"": []}
    for phrase, _ in PASSAGES:
        terms = phrase.split()
        places[phrase] = [k for k in range(len(words)) if words[k:k + len(terms)] == terms]
    near = lambda k, phrase: any(k <= other <= k + REACH for other in places[phrase])
    return ",".join(sorted({label for label, first, needed, barred in LICENSES
                            if any((not needed or near(k, needed)) and not near(k, barred) for k in places[first])}))


def test_labels_match_brute_force(spark):
    # Made-up files, put together from passages of licenses.
    rng = random.Random(11)
    filler = lambda: " ".join(rng.choice(["the", "license", "version", "2", "software", "of", "public"]) for _ in range(rng.choice([0, 3, 60, 200])))
    texts = [" ".join(f"{filler()} {rng.choice(PASSAGES)[1]}" for _ in range(rng.randrange(5))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(map(plain, texts)))


def test_licenses_that_share_most_of_their_text(spark):
    passage = dict(PASSAGES)
    bsd = passage["source and binary forms with or without modification are permitted"]
    endorse = passage["endorse or promote products derived from this software without specific prior written permission"]
    gpl = passage["gnu general public license"]
    texts = {
        "bsd,bsd-2-clause": f"{bsd} 2. Redistributions in binary form must reproduce the above copyright notice.",
        "bsd,bsd-3-clause": f"{bsd} 2. Redistributions in binary form must reproduce the above copyright notice. 3. {endorse}",
        "gpl,gpl-2": f"/* {gpl}; either version 2 of the License, or (at your option) any later version. */",
        "gpl,gpl-3": f"# {gpl}, either version 3 of the License, or\n# (at your option) any later version.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = sorted(scan_licenses(docs).collect())
    assert [r.labels for r in got] == list(texts) and all(r.score == 1 for r in got)
    assert scan_licenses(docs.limit(0)).count() == 0
