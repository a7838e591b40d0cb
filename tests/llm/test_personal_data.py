"""Personal data against plain patterns, and disguised identifiers at their place in the source (all made up)."""

import hashlib
import random
import re

import pytest

from adspark.llm import personal_data
from adspark.llm.personal_data import KINDS, disguised, identifiers


def _luhn(digits):
    total = 0
    for n, d in enumerate(reversed(digits)):
        total += int(d) if n % 2 == 0 else sum(map(int, str(2 * int(d))))
    return total % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


# The kinds as plain patterns with the check that follows them.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m[0])) <= 15),
}


def _expected(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, (pattern, good) in PATTERNS.items()
                  for m in re.finditer(pattern, text) if good(m))


def test_plain_identifiers_agree_with_the_patterns():
    r = random.Random(4)
    alphabets = ["a@.b-", "12.5@", "4 -0+", "+1 ().-9", "a1@.+ é\n_"]
    for k in range(40_000):
        text = "".join(r.choice(alphabets[k % 5]) for _ in range(r.randint(0, 40)))
        assert identifiers(text) == _expected(text), repr(text)
    card = "4111 1111 1111 1111"
    text = f"x {card} y 4111-1111-1111-1112 a.b@c.d_e@f.gh 1.2.3.4.5.6.7.8 300.1.1.1"
    assert identifiers(text) == _expected(text)
    assert text[slice(*identifiers(text)[0][::2])] == card


@pytest.mark.parametrize("kind, text, source", [
    ("email", "write to ana (at) mail [dot] example {dot} org now", "ana (at) mail [dot] example {dot} org"),
    ("email", "write to ana at mail dot example dot org now", "ana at mail dot example dot org"),
    ("email", "écris à ana＠mail．example。org!", "ana＠mail．example。org"),
    ("email", "а​na@mаil.example.org", "а​na@mаil.example.org"),
    ("ip", "host one nine two dot one six eight dot zero dot seven up", "one nine two dot one six eight dot zero dot seven"),
    ("card", "pay ４１１１ １１１１ １１１１ １１１１ soon", "４１１１ １１１１ １１１１ １１１１"),
    ("phone", "ring plus one seven one five five five two zero two eight today",
     "plus one seven one five five five two zero two eight"),
    ("phone", "+1 555–010–7788", "+1 555–010–7788"),
])
def test_disguised_identifiers_map_back_to_the_source(kind, text, source):
    plain = identifiers(text)
    assert [(KINDS[k], text[a:b]) for a, k, b in disguised(text, plain)] == [(kind, source)]


def test_prose_and_plain_identifiers_gain_nothing():
    for text in ("Look at example.com, one or two of them (at least).", "meet at noon dot", "ana@mail.example.org dot",
                 "+1 (017) 555-7713 one", "½ a point, plus un peu", ""):
        assert disguised(text, identifiers(text)) == []


def test_report_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: "é a@b.cd 10.0.0.1", 4: "x" * 300_000 + "@", 5: "1" * 300_000, 6: " " * 300_000,
             7: "a at b dot cd +1 555 010 7788"}
    rows = [(k, t, "x", 1) for k, t in texts.items()] + [(3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, spans int")
    got = personal_data.personal_data_report(docs).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 3, 4, 5, 6, 7]
    for row in got:
        found = _expected(texts[row.doc_id] or "") if row.doc_id in (1, 2, 3, 7) else []
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == n for _, k, _ in found) for n in range(4)]
        assert row.spans == ("email:0:13,phone:14:29" if row.doc_id == 7 else listed)
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0
