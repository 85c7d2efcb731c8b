"""Base kinds against a plain-Python search; other kinds through votes and cues."""

import hashlib
import re

from eventide.llm.personal_data import fit_labelers, learn, mask_personal_data, personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# personal data and secrets are made up for the test
TEXTS = [
    None, "", "nothing here 12 34", "a@b.c_d@e.f ..x@y.z.@q mail a+b%c@d-e.co.uk.", "😀é a@b.cd é 1.2.3.4.5.6.7.8",
    "256.1.1.1 0255.01.0001.00 1.2.3 1.2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111",
    "+1 (555) 010-9999. +49 30 1234567-+33 1 23 45 67 89 +1 2", "1" * 3000 + " a" * 300 + "x" * 30000 + "@",
    "token = \"a94a8fe5ccb19ba61c4c0873d391e987982fbbd3\" ok", "a@b.co " * 700, "+" * 50 + "1 234 567 890\n1",
    "password=36fdea71d793cf922e in", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1.1.1.1", "pay +12345678901234567 now",
]


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def valid(kind, said):
    digits = re.sub("[^0-9]", "", said)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in said.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_equal_a_plain_search(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], None), (4, TEXTS[4], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = personal_data_spans(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[3 if r.doc_id is None else r.doc_id] or ""
        want = {k: [m for m in re.finditer(p, text) if valid(k, m[0])] for k, p in PATTERNS.items()}
        base = [f"{k}:{m.start()}:{m.end()}" for k, found in want.items() for m in found]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(x) for x in want.values()], text[:80]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert base == [x for x in r.spans.split(",") if x.split(":")[0] in PATTERNS]
    secret = next(r for r in got if r.doc_id == 9)
    assert secret.spans == "secret:9:49"


def test_masking(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in mask_personal_data(docs, learn(docs)).collect()}
    assert out[0] is None and out[2] == TEXTS[2]
    assert out[12] == "password=<SECRET> in"
    assert out[10] == "<EMAIL> " * 700
    assert out[4] == "😀é <EMAIL> é <IP>.<IP>"
    assert out[6] == "<CARD> and 4111-1111-1111-1112 4111111111111111"


def test_em_trusts_the_labelers_that_agree():
    # two good labelers and one that says yes at random
    counts = {f"secret:{a}{b}{c}:1": n for (a, b), n in {(1, 1): 450, (0, 0): 450, (1, 0): 50, (0, 1): 50}.items()
              for c in (0, 1)}
    chance, rates = fit_labelers(counts)
    assert chance["secret:110:1"] > 0.9 > 0.1 > chance["secret:001:1"]
    assert abs(rates[2][0] - rates[2][1]) < 0.1 < 0.5 < rates[0][0] - rates[0][1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert learn(docs) == [] and mask_personal_data(docs, []).count() == 0
