"""Identifier spans against the plain expressions, and learned contexts on made-up texts."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from adherex.llm.personal_data import KINDS, fixed_forms, personal_data, without_personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain(text):
    """The forms by their defining expressions, each searched over the whole text."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(*m.span(), k) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="ab1207.@@-+() _%é\n", max_size=60))
def test_forms_equal_the_plain_expressions(text):
    assert fixed_forms(text) == plain(text)


def test_made_up_numbers_of_valid_form():
    text = "x 4111 1111 1111 1111, +1 (555) 010-2030 a.b@c.example.org_d@e.fr 10.0.0.255.7 " + "1" * 30000 + "@" * 3000
    assert fixed_forms(text) == plain(text)
    assert [k for *_, k in fixed_forms(text)] == ["card", "phone", "email", "email", "ip"]


def test_contexts_learned_from_seeds_find_other_forms(spark):
    # Made-up people and numbers.
    rng = random.Random(1)
    phone = lambda: f"+1 (555) {rng.randrange(100, 1000)}-{rng.randrange(1000, 10000)}"
    rows = [(i, f"Hello, please call me {phone()} or write.") for i in range(40)]
    rows += [(100 + i, f"Hello, please call me 0{rng.randrange(10**8, 10**9)} é or write.") for i in range(3)]
    rows += [(200 + i, f"The parcel number {rng.randrange(10**8, 10**9)} was lost.") for i in range(20)]
    rows += [(300, None), (301, ""), (100, rows[40][1]), (302, "call me")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kind string").repartition(3)
    got = personal_data(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_phone == (r.doc_id < 40)
        assert r.found == (["phone:22:32"] if 100 <= r.doc_id < 103 else [])
        assert r.spans == r.base + r.found


def test_few_seeds_among_other_numbers_are_not_trusted(spark):
    # Made-up numbers.
    rows = [(i, f"Hello, please call me +1 (555) 010-200{i} or write.") for i in range(3)]
    rows += [(10 + i, f"Hello, please call me 7304518{i} or write.") for i in range(7)]
    assert all(r.found == [] for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect())


def test_found_identifiers_support_new_contexts(spark):
    # Made-up numbers.
    rows = [(i, f"Hello, please call me +1 (555) 010-20{i} or write.") for i in range(10, 50)]
    rows += [(100 + i, f"Hello, please call me 07304518{i} or write.") for i in range(6)]
    rows += [(200 + i, f"The office line is 07304518{i} today.") for i in range(7)]
    got = {r.doc_id: r.found for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == ["phone:22:31"] and got[206] == ["phone:19:28"]


def test_identifiers_of_any_form_are_found_whole(spark):
    # Made-up people and numbers.
    rows = [(i, f"Hello, please call me +1 (555) 010-20{i} or write to ann{i}@example.org for more.") for i in range(10, 50)]
    others = {100: "(555) 010-4567", 101: "0730 45 18", 102: "ann_smith"}
    rows += [(i, f"Hello, please call me {value} or wait.") for i, value in others.items()]
    rows += [(103, "You can write to ann at example dot org for more.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.found for r in personal_data(df).collect()}
    assert {i: got[i] for i in others} == {i: [f"phone:22:{22 + len(value)}"] for i, value in others.items()}
    assert got[103] == ["email:17:39"]
    texts = {r.doc_id: r.text for r in without_personal_data(df).collect()}
    assert texts[102] == "Hello, please call me [PHONE] or wait." and texts[103] == "You can write to [EMAIL] for more."


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_address_part_with_very_many_zeros():
    text = "0" * 5000 + "1.2.3.4 and 1.2.3." + "0" * 5000 + "256"
    assert fixed_forms(text) == [(0, 5007, "ip")]


def test_unrelated_documents_change_nothing(spark):
    # Made-up people and numbers.
    rows = [(i, f"Hello, please call me +1 (555) 010-20{i} or write.") for i in range(10, 50)]
    rows += [(100, "Hello, please call me ann_smith or write."), (101, "Hello, please call me 07304518 or write.")]
    rng = random.Random(2)
    more = [(1000 + i, " ".join(rng.choices(["of", "the", "river", "12", "stone", f"{i}@example.org", "77312"], k=60))) for i in range(300)]
    schema = "doc_id long, text string"
    alone = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, schema)).collect()}
    among = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows + more, schema)).collect()}
    assert alone[100] == ["phone:22:31"] and alone == {i: among[i] for i in alone}
