"""The secret scan against plain patterns, and its tests for randomness. All passwords and keys here are made up."""

import random
import re
import string

from kontora.llm import secrets

SCHEMA = "doc_id long, text string, spans string, kind string"

ALPHABETS = {"base64": string.ascii_letters + string.digits + "+/", "lower": string.ascii_lowercase + string.digits,
             "base32": string.ascii_uppercase + "234567", "hex": "0123456789ABCDEF"}
ORDINARY = ["getUserNameReport2023", "/usr/local/lib/python3/site-packages", "internationalization-support",
            "Donaudampfschifffahrtsgesellschaft", "2023-05-12-report-final-v2", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "HTTPSConnectionPoolManager", "x86_64-unknown-linux-gnu", "a" * 40, "-" * 40, "MAX_CONNECTIONS_PER_HOST",
            "com/example/app/v1/users/2", "1234567890123456789"]


def plain_spans(text):
    """Secrets with a form of their own, by their definitions alone."""
    found = []
    for kind, pattern, group, least in [
            (0, r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
            (1, "AKIA[A-Z0-9]+", 0, 18), (2, "[0-9a-f]+", 0, 16)]:
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_with_a_form_match_plain_patterns():
    pick = random.Random(5)
    parts = ["password", "Secret", "TOKEN", "api_key", "apikey", "ſecret", "toKen", "=", ":", " ", "'", '"', "AKIA", "AKIA" + "Q7" * 7, "é",
             "deadbeef", "0123456789abcdef", "abc.def/ghi-jkl", "x", "F00", "\n", "hunter2hunter2"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        assert [span for span in secrets.find_spans(text) if span[1] < 3] == plain_spans(text), text


def test_random_runs_are_found_and_ordinary_writing_is_not():
    pick = random.Random(6)
    for letters in ALPHABETS.values():
        keys = ["".join(pick.choices(letters, k=48)) for _ in range(200)]
        assert sum(len(secrets.random_runs([key])) for key in keys) >= 190
    assert secrets.random_runs(ORDINARY) == []
    assert not any(secrets.random_runs([run]) for run in ORDINARY)
    key = "".join(pick.choices(ALPHABETS["base64"], k=40)).replace("/", "x")
    text = f"é {' '.join(ORDINARY)} {key} and token={key}"
    start = text.index(key)
    assert [span for span in secrets.find_spans(text) if span[1] == 3] == [(start, 3, start + 40)]


def test_scan_of_odd_rows(spark):
    long = "word " * 200_000 + "password = abcdefghijkl"
    rows = [(1, None), (2, ""), (3, long), (4, "é deadbeefdeadbeef"), (4, "é deadbeefdeadbeef"), (None, "x")]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = sorted(((row.doc_id or 0, [tuple(span) for span in row.spans]) for row in secrets.find_secrets(table).collect()))
    assert found == [(0, []), (1, []), (2, []), (3, [("assign", 1_000_000, 1_000_023)]),
                     (4, [("hex", 2, 18)]), (4, [("hex", 2, 18)])]
    assert secrets.find_secrets(table.limit(0)).count() == 0
