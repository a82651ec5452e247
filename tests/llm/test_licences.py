import random
import re

from oplabel.llm.licences import BASE_PHRASES, find_licences, parse_expression, scan_licences


def by_hand(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})


def test_phrase_places_equal_a_plain_search():
    rng = random.Random(1)
    pieces = ["MIT", "mit", "license", "License", "apache", "General", "public", "é", "x2", "中", "`", "\x7f", "ß-", "K"]
    for _ in range(400):
        text = "".join(rng.choice(pieces) + rng.choice([" ", "-", "\n", ", ", ""]) for _ in range(30))
        assert tuple(scan_licences(text))[:5] == by_hand(text), text


def test_expressions_follow_precedence():
    assert parse_expression("MIT").freedom == 0.95
    assert parse_expression("GPL-2.0-only OR MIT").freedom == 0.95
    assert parse_expression("GPL-2.0 AND MIT OR Apache-2.0").freedom == 0.9
    assert parse_expression("GPL-2.0 AND (MIT OR Apache-2.0)").freedom == 0.4
    assert parse_expression("GPL-2.0 WITH Classpath-exception-2.0").freedom == 0.5
    assert parse_expression("LGPL-3.0 or CC-BY-NC-4.0").labels == {"lgpl", "cc-by-nc"}
    for malformed in ("", "MIT OR", "(MIT", "MIT)", "MIT Apache-2.0", "AND", "()"):
        assert parse_expression(malformed) is None, malformed


def test_a_tag_counts_whatever_follows_its_expression():
    for behind, labels in {
        ": MIT -->": ["mit"], ": MIT-->": ["mit"], ": MIT (see LICENSE)": ["mit"], ": Zlib */ int x;": ["zlib"],
        ": (MIT OR GPL-2.0+) and more text follows": ["gpl", "mit"], ": MIT. Or ask us": ["mit"], ": MIT OR": ["mit"],
        ": GPL-2.0 WITH Classpath-exception-2.0 AND ISC # x y": ["gpl", "isc"], ":</b> MIT<br>Copyright": ["mit"],
        ": mit or zlib": ["mit", "zlib"], ": MIT and so on": ["mit"], " MIT is used here": ["mit"], " tags are short": [],
        ": MIT */ a(); /* SPDX-License-Identifier: Apache-2.0 */ b();": ["apache", "mit"], ": (MIT": [], ":\nMIT": [],
    }.items():
        assert scan_licences(f"<!-- SPDX-License-Identifier{behind}").labels == labels, behind
    assert scan_licences("SPDX-License-Identifier: GPL-2.0 OR MIT -->").score == 0.95


def test_tags_and_notices_give_labels(make_documents, odd_rows):
    rows = odd_rows + [
        (50, "// SPDX-License-Identifier: (MIT OR GPL-3.0-or-later)\nint x;"), (51, "Licensed under CC BY-NC 4.0."),
        (52, "Released under the MIT License."), (53, "GNU Lesser General Public License"),
    ]
    got = {r.doc_id: r for r in find_licences(make_documents(rows)).collect()}
    assert got[50].labels == ["gpl", "mit"] and got[50].score == 0.95 and got[50].base_labels == []
    assert "cc-by-nc" in got[51].labels and got[51].score == 0.2
    assert got[52].labels == got[52].base_labels == ["mit"] and got[52].first_word == 3
    assert got[53].base_labels == ["gpl"] and got[53].labels == ["gpl", "lgpl"]
    assert got[1].score == 0.5 and got[1].first_word is None and got[1].n_words == 0
    assert find_licences(make_documents([])).collect() == []
