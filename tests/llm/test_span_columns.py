"""The span columns of the secret and personal-data jobs against plain scans of every text."""

import random
import re
from hashlib import sha256

import pytest

from sedimento.llm import personal_data, secret_scan

# Credentials and personal data are made up for this test, most of them broken on purpose.
SECRETS = ["password", "Secret_key", "API_KEY", "apikey", "token", '"', "'", " ", "=", ":", " = ", "AKIA", "ABCDEFGH1234", "AKIAABCDEFGHIJKL",
           "0123456789abcdef", "deadbeef" * 4, "hunter2hunter2", "x", "é", "\n", "aB3dE5gH7jK9mN1pQ3sT5vW7yZ", "/+_.-"]
PERSONAL = ["a.b", "@", "example", ".org", ".", "-", " ", "10", "256", "255", "1.2.3.4", "4111 1111 1111 1111", "4111-1111", "1111", "+", "+1 (456) ",
            "555-2186", "7", "0" * 12, "é", "\n", "(", "mail me@here.example.org", ","]


def secret_base(text):
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    yield from ((m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 8)
    yield from ((m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16)
    yield from ((m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def personal_base(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    yield from ((m.start(), 0, m.end()) for m in re.finditer(email, text))
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    yield from ((m.start(), 1, m.end()) for m in ips if all(int(p) <= 255 for p in m[0].split(".")))
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    yield from ((m.start(), 2, m.end()) for m in cards if 12 <= len(digits(m)) <= 19 and luhn(digits(m)))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    yield from ((m.start(), 3, m.end()) for m in phones if 9 <= len(digits(m)) <= 15)


@pytest.mark.parametrize(("job", "pieces", "base", "kinds"), [
    (secret_scan.secret_spans, SECRETS, secret_base, ["assign", "access", "hex"]),
    (personal_data.personal_data_spans, PERSONAL, personal_base, ["email", "ip", "card", "phone"]),
])
def test_base_spans_equal_a_plain_scan(spark, scratch, job, pieces, base, kinds):
    draw = random.Random(8)
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 25))) for _ in range(3000)] + [None, "", " ", "".join(pieces) * 300]
    rows = [(i, t, draw.choice(["en", None]), draw.choice(["a", "b", None])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in job(spark, scratch).collect()}
    assert len(got) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        spans = sorted(base(text or ""))
        named = [f"{kinds[k]}:{s}:{e}" for s, k, e in spans]
        assert [got[i][f"n_{k}"] for k in kinds] == [sum(r == rank for _, r, _ in spans) for rank in range(len(kinds))], text
        assert got[i].base_sha256 == sha256(",".join(named).encode()).hexdigest(), text
        listed = got[i].spans.split(",") if got[i].spans else []
        assert [s for s in listed if s.split(":")[0] in kinds] == named
        assert [int(s.split(":")[1]) for s in listed] == sorted(int(s.split(":")[1]) for s in listed)
        seen |= {k for _, k, _ in spans}
    assert seen == set(range(len(kinds)))


def test_keys_among_many_tokens_take_time_in_proportion():
    import time

    # Made-up credentials, as a long key file holds them.
    line = "password=abcdefgh12345 aB3dE5gH7jK9mN1pQ3sT5vW7yZ\n"

    def seconds(lines):
        start = time.process_time()
        assert len(secret_scan.candidates(line * lines)) == 2 * lines
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 100 * max(seconds(2000), 0.005)
